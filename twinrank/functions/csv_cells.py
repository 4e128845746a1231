"""Column expressions to parse RFC 4180 records, normalize headers, and infer and cast types.

Spark's CSV parser silently repairs malformed quoting, does not expose a record's field count and
rewrites line breaks inside quotes. Ingestion must reject malformed quoting, validate field counts
and preserve line breaks, so records are parsed with regular expressions instead. Possessive
quantifiers prevent stack overflows on long cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinrank.functions.text import strip

# Cell values treated as null, whether quoted or not.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")
# Literal patterns for each inferable column type, in order of precedence.
LITERAL_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}

_OPEN_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTED}"|[^",\r\n]*+)'


def is_well_formed(record: Column, max_fields: int | None = None) -> Column:
    """Check whether a record has valid RFC 4180 quoting and at most ``max_fields`` fields."""
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix that ends in an unclosed quoted field."""
    return text.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_QUOTED}\z")


def split_record(record: Column) -> Column:
    """Split a well-formed record into unquoted cells, without padding or truncation."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(fields, unquote)


def column_name(header_cell: Column) -> Column:
    """Normalize a header cell to a column name: trim, replace spaces with ``_`` and lowercase."""
    return F.lower(F.translate(strip(header_cell), " ", "_"))


def parse_cell(cell: Column, data_type: str = "string") -> Column:
    """Parse a cell as ``data_type``, returning null for missing-value markers and invalid values.

    A cast alone would be too lenient: it accepts ``4D`` as a number and ``N`` as a boolean.
    """
    if data_type in ("tinyint", "smallint", "int"):
        is_valid = cell.rlike(LITERAL_PATTERNS["bigint"])
    elif data_type == "float" or data_type.startswith("decimal"):
        is_valid = cell.rlike(LITERAL_PATTERNS["double"])
    elif data_type in LITERAL_PATTERNS:
        is_valid = cell.rlike(LITERAL_PATTERNS[data_type])
    else:
        is_valid = ~cell.isin(*MISSING_MARKERS)
    return F.when(is_valid, cell.try_cast(data_type))


def cast_lossless(value: Column, source_type: str, target_type: str) -> Column:
    """Cast between inferred types, returning null if the target type has no equal value."""
    if source_type == "string":
        return value if target_type == "string" else parse_cell(value, target_type)
    if (source_type, target_type) == ("double", "bigint"):
        return F.when(
            (value == F.rint(value)) & (value < 2.0**63), value.try_cast("bigint")
        )
    can_cast = target_type in (source_type, "string") or "boolean" not in (
        source_type,
        target_type,
    )
    return (value if can_cast else F.lit(None)).cast(target_type)


def infer_type(cell: Column) -> Column:
    """Aggregate a column to the first type matching all non-missing values, else ``string``."""
    bigint_bit, double_bit, boolean_bit = 1, 2, 4
    type_mask = (
        F.when(parse_cell(cell, "bigint").isNotNull(), bigint_bit | double_bit)
        .when(cell.rlike(LITERAL_PATTERNS["double"]), double_bit)
        .when(cell.rlike(LITERAL_PATTERNS["boolean"]), boolean_bit)
        .when(parse_cell(cell).isNotNull(), 0)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask == bigint_bit | double_bit, "bigint")
        .when(common_mask == double_bit, "double")
        .when(common_mask == boolean_bit, "boolean")
        .otherwise("string")
    )
