"""Helpers for publishing and inspecting tables in the session catalog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.locations import Location


def create_database(name: str, folder: Location) -> None:
    """Create a database in the given folder, unless one of that name exists."""
    folder.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": folder.qualified()},
    )


def require_replaceable(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` if ``table`` is a view or managed table, since replacing it would lose data."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table} exists and is not an external table")


def publish_table(
    table: str, folder: Location, schema: StructType, num_buckets: int = 0
) -> None:
    """Create or replace an external table pointing to a committed Parquet folder.

    No data is copied. If the schema and ticker bucket count are unchanged, the switch is a single
    catalog update, so readers see either the old rows or the new ones.
    """
    spark = folder.spark
    sql_args = {"table": table, "folder": folder.qualified()}
    schema_matches = (
        spark.catalog.tableExists(table) and spark.table(table).schema == schema
    )
    if (
        schema_matches
        and int(_describe_table(spark, table).get("Num Buckets", 0)) == num_buckets
    ):
        spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", sql_args)
        spark.catalog.refreshTable(table)
    else:
        require_replaceable(spark, table)
        bucket_clause = (
            f"CLUSTERED BY (ticker) INTO {num_buckets:d} BUCKETS" if num_buckets else ""
        )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", sql_args)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder",
            sql_args,
        )


def get_table_location(spark: SparkSession, table: str) -> Location:
    """Return the storage location of a published table."""
    return Location(spark, _describe_table(spark, table)["Location"])


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    return {name: value for name, value, _ in metadata_rows}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``table_name, row_count`` row per table."""
    counts = (
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, rows in tables.items()
    )
    return reduce(DataFrame.union, counts)
