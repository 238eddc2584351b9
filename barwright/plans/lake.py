"""The data lake layers that the daily refresh maintains under one root folder."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from barwright.locations import Location
from barwright.plans.published import get_published_versions
from barwright.scaling.scratch import scratch_folder
from barwright.schemas import BARS_SCHEMA, DATE, LONG, STRING, schema
from barwright.session import create_isolated_session
from barwright.sources.catalog import get_table_location
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)

# Let Spark read count, min and max from Parquet footers. Only the DataSource V2 reader supports this.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_USAGE_SCHEMA = schema(
    StructField("dataset", STRING, nullable=False),
    StructField("row_count", LONG, nullable=False),
    StructField("stored_rows", LONG, nullable=False),
    first_date=DATE,
    last_date=DATE,
)


class ReclaimedSpace(NamedTuple):
    files: int
    bytes: int


class Lake:
    """The raw and clean layers, their reports, and the database that serves the clean layer."""

    def __init__(self, root: Location, database: str = "market"):
        self.root = root
        self.spark = root.spark
        self.database = database
        self.raw = Dataset(root / "raw" / "bars", BARS_SCHEMA)
        self.rejected_lines = Dataset(root / "raw" / "rejected_lines")
        self.key_report = Dataset(root / "raw" / "key_report")
        self.kpis = Dataset(root / "clean" / "kpis", bucketed=True)
        self.correlations = Dataset(root / "clean" / "correlations")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake with its own database, scoped to the application's lifetime."""
        root = scratch_folder(spark, "lake")
        return cls(root, root.name.replace("-", "_"))

    @property
    def clean(self) -> dict[str, Dataset]:
        """The clean datasets, keyed by published table name."""
        return {"kpis": self.kpis, "correlations": self.correlations}

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a published table that is unaffected by later refreshes."""
        return self.spark.table(self.table_name(name))

    def superseded(self) -> list[Location]:
        """List old versions that no dataset or table references, for a retention job to remove."""
        tables = filter(
            self.spark.catalog.tableExists, map(self.table_name, self.clean)
        )
        in_use = {get_table_location(self.spark, table).qualified() for table in tables}
        in_use |= {
            version.qualified()
            for version in get_published_versions(self.root).values()
        }
        return [
            old
            for dataset in self._datasets()
            for old in dataset.superseded()
            if old.qualified() not in in_use
        ]

    def reclaim(self) -> ReclaimedSpace:
        """Reclaim storage from superseded versions written by this instance.

        Versions written by earlier processes are retained and only listed by ``superseded``. DataFrames
        that depend on a reclaimed version can no longer be read.
        """
        unused_versions = self.superseded()
        file_sizes = [
            size
            for dataset in self._datasets()
            for size in dataset.reclaim(unused_versions)
        ]
        log.info(
            "freed %d files and %d bytes under %s",
            len(file_sizes),
            sum(file_sizes),
            self.root.path,
        )
        return ReclaimedSpace(len(file_sizes), sum(file_sizes))

    def usage(self) -> DataFrame:
        """Return each large dataset's current row count, row count across all versions, and date range.

        Statistics are computed eagerly from Parquet footers. Rows are scanned only if a footer lacks min/max dates.
        """
        try:
            stats = self._measure(
                create_isolated_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS)
            ).collect()
        except (Py4JJavaError, PySparkException):
            log.warning(
                "the footers under %s do not tell its usage, so its rows are read",
                self.root.path,
            )
            stats = self._measure(self.spark).collect()
        # With aggregate pushdown, the count of an empty dataset is null.
        usage = [
            (name, count or 0, (count or 0) + other_count, *dates)
            for name, count, other_count, *dates in stats
        ]
        return self.spark.createDataFrame(
            pa.table(list(zip(*usage)), _USAGE_SCHEMA.names), _USAGE_SCHEMA
        )

    def _measure(self, spark: SparkSession) -> DataFrame:
        def compute_stats(name: str, dataset: Dataset) -> DataFrame:
            current = dataset.current()
            data_schema = dataset.read().schema
            reader = spark.read.schema(data_schema)
            other_paths = [
                version.path for version in dataset.versions() if version != current
            ]
            other_count = reader.parquet(*other_paths).count() if other_paths else 0
            date_range = (
                [F.min("date"), F.max("date")]
                if "date" in data_schema.names
                else [F.lit(None), F.lit(None)]
            )
            return reader.parquet(current.path).agg(
                F.lit(name), F.count("*"), F.lit(other_count), *date_range
            )

        datasets = {
            "raw_bars": self.raw,
            "clean_kpis": self.kpis,
            "clean_correlations": self.correlations,
        }
        return reduce(DataFrame.union, starmap(compute_stats, datasets.items()))

    def _datasets(self) -> list[Dataset]:
        return [self.raw, self.rejected_lines, self.key_report, *self.clean.values()]
