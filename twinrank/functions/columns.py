"""General-purpose column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name; ``F.col`` would parse a dot as field access."""
    return F.col(quote_identifier(name))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; an array lambda would recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def fingerprint(value: Column | str) -> Column:
    """Hash a wide value, such as a vector, to a 128-bit sort or join key."""
    return F.concat_ws(
        "-", F.hex(F.xxhash64(value)), F.hex(F.xxhash64(F.lit(1), value))
    )
