"""SQL, Spark catalog and JDBC operations on the car dataset. Each reads back its result."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrank.queries.dataset import CAR_TYPES, Dataset
from twinrank.runtime import make_temp_path
from twinrank.sources import catalog, statements
from twinrank.sources.jdbc import Database, non_finite_as_text

JDBC_URL = "spark.twinrank.jdbcUrl"
BATCH_ROWS = 1_000_000

YEARLY_SUMMARY = """
    SELECT make, model_year, count(*) AS n_cars, count(DISTINCT model) AS n_models,
           count_if(hybrid) AS n_hybrid
    FROM IDENTIFIER(:cars) GROUP BY make, model_year
"""
RECENT_CARS_OF_MAKE = """
    SELECT id, make, model, model_year, trim_description
    FROM IDENTIFIER(:cars) WHERE make = :make AND model_year >= :since
"""
DESCRIPTIONS = "SELECT id, make, trim_description FROM IDENTIFIER(:cars)"
SHORTLIST_SCRIPT = (
    "DROP TABLE IF EXISTS IDENTIFIER(:target)",
    """CREATE TABLE IDENTIFIER(:target)
       (id bigint, make string, model_year bigint, hybrid boolean) USING parquet""",
    """INSERT INTO IDENTIFIER(:target)
       SELECT id, make, model_year, hybrid FROM IDENTIFIER(:cars) WHERE hybrid""",
    """INSERT INTO IDENTIFIER(:target)
       SELECT id, make, model_year, hybrid FROM IDENTIFIER(:cars) WHERE model_year >= 2024""",
)


def sql_select(
    spark: SparkSession, folder: str, statement: str = YEARLY_SUMMARY
) -> DataFrame:
    """Run a SELECT over the cars; by default, a summary per make and model year."""
    return statements.select(spark, statement, {"cars": Dataset(spark, folder).cars})


def sql_parameterized(
    spark: SparkSession, folder: str, make: str = "D'Arvenne", since: int = 2018
) -> DataFrame:
    """Filter cars by make and minimum model year using a parameterized query."""
    params = {"cars": Dataset(spark, folder).cars, "make": make, "since": since}
    return statements.select(spark, RECENT_CARS_OF_MAKE, params)


def sql_select_chunked(
    spark: SparkSession, folder: str, chunk_rows: int = statements.CHUNK_ROWS
) -> DataFrame:
    """Export all descriptions, ordered by make and id, as consecutive chunks."""
    descriptions = statements.select(
        spark, DESCRIPTIONS, {"cars": Dataset(spark, folder).cars}
    )
    order_by = [F.asc_nulls_last("make"), "id"]
    return statements.export_chunks(
        descriptions, order_by, make_temp_path(spark, "export"), chunk_rows
    ).read()


def sql_execute(spark: SparkSession, folder: str) -> DataFrame:
    """Run a SQL script that rebuilds a shortlist table of hybrid cars and recent cars."""
    table = catalog.make_temp_table_name(spark, "shortlist")
    params = {"target": table, "cars": Dataset(spark, folder).cars}
    statements.execute(spark, SHORTLIST_SCRIPT, params)
    return spark.table(table).select(*catalog.table_columns(spark, table))


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table with an explicit schema and append the cars after validating the columns."""
    table = catalog.make_temp_table_name(spark, "cars")
    catalog.create_table(spark, table, {"id": "bigint"} | CAR_TYPES)
    catalog.append_checked(Dataset(spark, folder).cars.drop("embedding"), table)
    return spark.table(table)


def table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List the cars table's columns from the catalog, with their non-null counts."""
    table = _save_temp_table(Dataset(spark, folder).cars.drop("embedding"), "cars")
    columns = catalog.table_columns(spark, table)
    counts = spark.table(table).agg(*(F.count(name).alias(name) for name in columns))
    return counts.unpivot([], columns, "name", "n_values")


def table_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the cars table and recreate it with only hybrids, leaving no stale rows or columns."""
    cars = Dataset(spark, folder).cars.drop("embedding")
    table = _save_temp_table(cars, "cars")
    catalog.drop_table(spark, table)
    catalog.append(cars.filter("hybrid").select("id", "make", "model"), table)
    return spark.table(table)


def table_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cars only if the table is missing, running twice to show the load is idempotent."""
    cars = Dataset(spark, folder).cars.select("id", "make", "model")
    table = catalog.make_temp_table_name(spark, "cars")
    for _ in range(2):
        if not catalog.table_exists(spark, table):
            catalog.append(cars, table)
    return spark.table(table)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cars and then the change feed's upserts by column name, without chunking."""
    return table_append_chunked(spark, folder, batch_rows=None)


def table_append_chunked(
    spark: SparkSession, folder: str, batch_rows: int | None = BATCH_ROWS
) -> DataFrame:
    """Append the cars to a new table, then the change feed's upserts in reversed column order."""
    dataset = Dataset(spark, folder)
    columns = ["id", "make", "model", "model_year", "trim_description"]
    table = catalog.make_temp_table_name(spark, "history")
    catalog.append(dataset.cars.select(*columns), table, batch_rows)
    catalog.append(
        _exclude_deletes(dataset.changes).select(*reversed(columns)), table, batch_rows
    )
    return spark.table(table)


def table_insert_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the change feed's upserts by column position, which swaps ``make`` and ``model``."""
    dataset = Dataset(spark, folder)
    table = _save_temp_table(dataset.cars.select("id", "make", "model"), "cars")
    catalog.insert_positional(
        _exclude_deletes(dataset.changes).select("id", "model", "make"), table
    )
    return spark.table(table)


def table_replace_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a table with the question log, adding a zero-based chronological row index."""
    dataset = Dataset(spark, folder)
    table = _save_temp_table(dataset.cars, "cars")
    question_log = dataset.table("question_log").select(
        "ask_id", "asked_at", "question"
    )
    catalog.replace_indexed(question_log, table, ["asked_at", "ask_id"])
    return spark.table(table)


def table_replace_chunked(
    spark: SparkSession, folder: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Overwrite a table's schema and data with the prices in the change feed."""
    dataset = Dataset(spark, folder)
    table = _save_temp_table(dataset.cars, "cars")
    prices = _exclude_deletes(dataset.changes).select(
        "id", "make", "base_msrp", "changed_at"
    )
    catalog.replace(prices, table, batch_rows)
    return spark.table(table)


def table_republish(
    spark: SparkSession, folder: str, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Rewrite the change feed table, filtering out deletes and keeping a subset of its columns."""

    def project_upserts(changes: DataFrame) -> DataFrame:
        detail_columns = [
            "changed_at",
            "make",
            "trim_description",
            "base_msrp",
            "hybrid",
        ]
        return _exclude_deletes(changes).select(
            "change_id", F.col("car_id").alias("object_id"), *detail_columns
        )

    table = _save_temp_table(Dataset(spark, folder).table("car_changes"), "changes")
    catalog.republish(spark, table, project_upserts, batch_rows)
    return spark.table(table)


def table_update_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete cars from before model year 2005 and set placeholder prices (<= 0) to null."""
    table = _save_temp_table(Dataset(spark, folder).cars, "cars")
    catalog.delete_and_update(
        spark,
        table,
        delete_where="model_year < 2005",
        update_where="base_msrp <= 0",
        new_values={"base_msrp": "NULL"},
    )
    return spark.table(table).drop("embedding")


def jdbc_roundtrip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Write the cars to a new database table and read them back, using parallel JDBC I/O.

    Without a ``database`` or the ``spark.twinrank.jdbcUrl`` setting, this uses Spark's bundled
    Derby, embedded in the driver process, which tasks can only reach in local mode.
    """
    database = database or Database(
        spark.conf.get(JDBC_URL, "jdbc:derby:memory:cars;create=true")
    )
    cars = Dataset(spark, folder).cars.drop("embedding")
    table = f"cars_{uuid.uuid4().hex}"
    database.write(non_finite_as_text(cars), table)
    jdbc_df = database.read(spark, table, "id", unique=True)
    return jdbc_df.select(
        *(F.col(name).cast(data_type) for name, data_type in cars.dtypes)
    )


def _save_temp_table(df: DataFrame, name: str) -> str:
    table = catalog.make_temp_table_name(df.sparkSession, name)
    catalog.append(df, table)
    return table


def _exclude_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col("deleted"))
