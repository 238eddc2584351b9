"""Read input tables with their declared schemas. Each table is one Parquet file or folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barwright.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table: ``<data_dir>/<name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_universe(
    spark: SparkSession, tickers: Sequence[str], universe_id: int = 0
) -> DataFrame:
    """Build a ``universes`` table containing a single ordered list of tickers."""
    # Arrow data is embedded in the query plan, so the optimizer knows how small it is.
    columns = {
        "universe_id": [universe_id] * len(tickers),
        "position": range(len(tickers)),
        "ticker": tickers,
    }
    return spark.createDataFrame(pa.table(columns), INPUT_SCHEMAS["universes"])
