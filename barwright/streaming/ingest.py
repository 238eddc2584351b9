"""Streaming jobs that ingest bars as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.locations import Location
from barwright.operators.bars import filter_universe
from barwright.plans.feed import BarStore
from barwright.schemas import BARS_SCHEMA, INT, LONG, TIMESTAMP_NTZ, STRING, schema
from barwright.sources.vendor_files import (
    STATUS_OK,
    filter_accepted_lines,
    parse_vendor_files,
    rejected_lines,
)
from barwright.streaming.job import StreamJob, foreach_batch_writer

_LINES_SCHEMA = schema(
    *schema(file_id=LONG, line_no=INT, fetched_at=TIMESTAMP_NTZ),
    *BARS_SCHEMA,
    line=STRING,
    status=STRING
)


class VendorFileIngest(StreamJob):
    """Appends every data line of the tracked tickers' vendor files to a Parquet sink, exactly once.

    Accepted and rejected lines are partitions of the same file sink, so its log commits them atomically.
    """

    def __init__(self, root: Location, universes: DataFrame):
        super().__init__(root)
        self.universes = universes
        self.store = root / "lines"

    def writer(self, vendor_files: DataFrame) -> DataStreamWriter:
        lines = parse_vendor_files(filter_universe(vendor_files, self.universes))
        rejected_text = F.when(F.col("status") != STATUS_OK, F.col("line"))
        return (
            lines.withColumn("line", rejected_text)
            .writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self.store.path)
        )

    def result(self) -> DataFrame:
        return filter_accepted_lines(self._stored())

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        return rejected_lines(self._stored())

    def _stored(self) -> DataFrame:
        return self.root.spark.read.schema(_LINES_SCHEMA).parquet(self.store.path)


class LatestBars(StreamJob):
    """Maintains the latest version of each daily bar from the live feed."""

    def __init__(self, root: Location):
        super().__init__(root)
        self.store = BarStore(root)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(feed, self.store.merge)

    def result(self) -> DataFrame:
        return self.store.bars.read()
