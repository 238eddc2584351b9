"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from barwright.scaling.scratch import scratch_folder
from barwright.schemas import INPUT_SCHEMAS
from barwright.sources.tables import read_table, table_path


def watch_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the declared schema of table ``name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches to backfill a streaming job.

    A micro-batch consists of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if _count_files(df) < batches:
        folder = (scratch_folder(spark, "replay") / name).path
        rows_per_file = math.ceil(
            df.count() / (batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return watch_folder(spark, folder, name, math.ceil(_count_files(df) / batches))


def _count_files(df: DataFrame) -> int:
    """Count input files in the JVM, because ``DataFrame.inputFiles`` would copy every path into Python."""
    return len(df._jdf.inputFiles())
