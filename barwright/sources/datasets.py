"""Versioned Parquet datasets with atomic writes.

Every write goes to a new numbered folder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten, so a failed job leaves the previous contents readable, and readers
stay on the version they started with. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.locations import Location
from barwright.scaling.groups import deduplicate_by_key
from barwright.scaling.joins import with_change_lower_bound
from barwright.schemas import BAR_KEY

# A version is a snapshot ("full"), one upsert ("changes"), or all upserts since the last snapshot ("folded").
_VERSION_NAME_PATTERN = re.compile(
    r"\d{8}-(?:(?P<buckets>\d+)buckets-)?(?:full|changes|folded)"
)
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SCHEMA_FILE = "_SCHEMA"

RowFilter = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class MissingDataset(FileNotFoundError):
    """Raised when a dataset has no committed version."""


def get_default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, so rows already partitioned by ticker need no extra shuffle on write."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bucket_count(version: Location) -> int:
    """Return the number of ticker buckets in a version, or 0 if it is not bucketed."""
    return int(_VERSION_NAME_PATTERN.fullmatch(version.name)["buckets"] or 0)


def read_version(
    version: Location,
    schema: StructType | None = None,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Read a version. If ``tickers`` is given, prune the buckets that cannot contain any of them."""
    reader = version.spark.read
    if not schema and (version / _SCHEMA_FILE).exists():
        schema = StructType.fromJson(json.loads((version / _SCHEMA_FILE).read_text()))
    if tickers is not None and (num_buckets := get_bucket_count(version)):
        bucket_ids = (
            tickers.select(F.pmod(F.hash("ticker"), F.lit(num_buckets)))
            .distinct()
            .collect()
        )
        # Spark suffixes each bucket file name with its bucket ID.
        suffixes = ",".join(f"{bucket_id:05d}" for (bucket_id,) in bucket_ids) or "none"
        reader = reader.option("pathGlobFilter", f"*_{{{suffixes}}}.c*")
    return (reader.schema(schema) if schema else reader).parquet(version.path)


class Dataset:
    """A dataset written as full snapshots. If no schema is declared, reads use the stored schema.

    If ``bucketed`` is true, rows are bucketed by ticker using Spark's hash bucketing.
    """

    def __init__(
        self, root: Location, schema: StructType | None = None, bucketed: bool = False
    ):
        self.root = root
        self.schema = schema
        self.bucketed = bucketed
        # Paths created by this instance, keyed by version. Only these are ever deleted.
        self._made: dict[Location, list[Location]] = {}

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Replace the dataset's contents with ``rows`` and return them as written.

        ``attachments`` are side tables specific to this version, stored in its ``_<name>`` subfolders.
        """
        if self.bucketed and (partition_by or attachments):
            raise ValueError(
                "a bucketed dataset takes neither partitions nor attachments"
            )
        return self._write(rows, "full", partition_by, attachments)

    def exists(self) -> bool:
        return bool(self._live())

    def current(self) -> Location:
        """Return the folder of the latest committed version."""
        live_versions = self._live()
        if not live_versions:
            raise MissingDataset(f"no finished dataset at {self.root.path}")
        return live_versions[-1]

    def read(self) -> DataFrame:
        return read_version(self.current(), self.schema)

    def versions(self) -> list[Location]:
        """List all version folders, oldest first, including superseded and uncommitted ones."""
        return [
            child
            for child in self.root.children()
            if _VERSION_NAME_PATTERN.fullmatch(child.name)
        ]

    def superseded(self) -> list[Location]:
        """List versions that the current contents no longer depend on, for a retention job to delete."""
        live_versions = self._live()
        return [
            version
            for version in self.versions()
            if live_versions
            and version.name < live_versions[-1].name
            and version not in live_versions
        ]

    def reclaim(self, unused_versions: Collection[Location]) -> list[int]:
        """Delete superseded ``unused_versions`` written by this instance and return the deleted file sizes.

        Versions from other runs, and files added to a version by anything else, are preserved.
        """
        deleted_sizes = []
        for version in self.superseded():
            if version in self._made and version in unused_versions:
                sizes = [
                    location.remove()
                    for location in [*self._made.pop(version), version]
                ]
                deleted_sizes += [size for size in sizes if size is not None]
        return deleted_sizes

    def _live(self) -> list[Location]:
        """List the committed versions that make up the current contents, oldest first."""
        live_versions = []
        eligible_types = ("full", "folded", "changes")
        for version in reversed(self.versions()):
            if (
                version.name.endswith(eligible_types)
                and (version / "_SUCCESS").exists()
            ):
                live_versions.insert(0, version)
                if version.name.endswith("full"):
                    break
                if version.name.endswith("folded"):
                    eligible_types = ("full",)
        return live_versions

    def _write(
        self,
        rows: DataFrame,
        version_type: str,
        partition_by: Sequence[str] = (),
        attachments: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        version_number = (
            max(
                (int(version.name.partition("-")[0]) for version in self.versions()),
                default=0,
            )
            + 1
        )
        conformed = rows.to(self.schema) if self.schema else rows
        # A single upsert is too small to justify one file per bucket.
        if self.bucketed and version_type != "changes":
            version = (
                self.root
                / f"{version_number:08d}-{get_default_bucket_count(rows.sparkSession)}buckets-{version_type}"
            )
            _write_buckets(conformed, version)
        else:
            version = self.root / f"{version_number:08d}-{version_type}"
            for name, side_table in (attachments or {}).items():
                side_table.write.parquet((version / f"_{name}" / "rows").path)
            conformed.write.option(_SUCCESS_MARKER_CONF, True).parquet(
                version.path, "append", list(partition_by)
            )
        if not self.schema:
            # Storing the schema saves readers a schema inference job and handles writes with no data files.
            (version / _SCHEMA_FILE).create_text(conformed.schema.json())
        self._note_written(version)
        return read_version(version, conformed.schema)

    def _note_written(self, version: Location) -> None:
        self._made[version] = version.descendants()


def read_side_table(version: Location, name: str, schema: StructType) -> DataFrame:
    """Read a side table that was written with a version."""
    return version.spark.read.schema(schema).parquet(
        (version / f"_{name}" / "rows").path
    )


def _write_buckets(rows: DataFrame, version: Location) -> None:
    """Write rows bucketed by ticker via a temporary external table, since Spark only buckets tables."""
    num_buckets = get_bucket_count(version)
    temp_table = f"barwright_writing_{uuid.uuid4().hex}"
    writer = rows.repartition(num_buckets, "ticker").write.bucketBy(
        num_buckets, "ticker"
    )
    writer.option(_SUCCESS_MARKER_CONF, True).saveAsTable(
        temp_table, "parquet", path=version.qualified()
    )
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


class KeyedDataset(Dataset):
    """A merge-on-read dataset with one row per key that supports upserts.

    Corrections can affect any part of the history, so copy-on-write would rewrite most of the dataset
    for every batch. Instead, an upsert writes only its own rows, and reads merge them with the latest
    snapshot. After ``fold_after`` upserts they are compacted into one version, or into a new snapshot
    once they reach a quarter of the current snapshot's size.

    For duplicate keys, ``pick`` selects a row by the ``precedence`` columns, which makes upserts
    idempotent and order-independent. Without precedence columns, the last write wins.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        pick: Callable[[Column, Column], Column] = F.max_by,
        fold_after: int = 16,
        bucketed: bool = False,
    ):
        super().__init__(root, schema, bucketed)
        self.keys = keys
        self.precedence = precedence
        self.pick = pick
        self.fold_after = fold_after

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert or update rows and return them as written.

        ``rows`` may contain duplicate keys only if the dataset has precedence columns.
        """
        if self.precedence:
            rows = self._winners(rows)
        written = self._write(rows, "changes" if self.exists() else "full")
        base_version, *delta_versions = self._live()
        if len(delta_versions) >= self.fold_after:
            if (
                base_version.name.endswith("full")
                and 4 * sum(map(Location.size, delta_versions)) < base_version.size()
            ):
                self._write(self._merged(delta_versions), "folded")
            else:
                self.replace(self.read())
        return written

    def read(self, key_filter: RowFilter = _identity) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write.

        Only upserted keys are merged; all other rows of the base version, usually the largest, pass
        through unchanged. For daily series, rows before a ticker's earliest upserted date also skip
        the shuffle. ``key_filter`` can filter rows by their keys before the merge.
        """
        live_versions = self._live()
        if len(live_versions) < 2:
            return key_filter(self.all_versions())
        base_version, *delta_versions = live_versions
        base_rows = key_filter(self._scan(base_version))
        if not set(BAR_KEY) <= set(self.keys):
            return self._overlaid(base_rows, delta_versions, key_filter)
        with_bounds = with_change_lower_bound(
            base_rows, self._scan(*delta_versions), "ticker", "date"
        )
        unchanged = with_bounds.filter("(date >= horizon) IS NOT TRUE").drop("horizon")
        # greatest() changes no dates, but depending on horizon stops Spark from pushing the key joins below this filter.
        merge_candidates = (
            with_bounds.filter("date >= horizon")
            .withColumn("date", F.greatest("date", "horizon"))
            .drop("horizon")
        )
        return self._overlaid(merge_candidates, delta_versions, key_filter).unionByName(
            unchanged
        )

    def read_tickers(self, tickers: DataFrame) -> DataFrame:
        """Return the current rows for ``tickers``, partitioned by ticker, using bucket pruning."""
        tickers = tickers.select("ticker")
        version_dfs = [
            read_version(version, self.schema, tickers) for version in self._live()
        ] or [self._scan()]
        # Avoid a semi join: Spark would push it down to each version, assume the union is partitioned by
        # ticker and remove the shuffle, even though the union can lose that partitioning at runtime.
        return self._winners(
            _union_with_version_number(version_dfs)
            .join(tickers.distinct(), "ticker")
            .repartition("ticker")
        )

    def all_versions(self) -> DataFrame:
        """Return the current rows plus superseded rows not yet removed by compaction. Requires no shuffle."""
        return self._scan(*self._live())

    def _note_written(self, version: Location) -> None:
        """Skip tracking written paths, which would grow without bound in a streaming job."""

    def _scan(self, *versions: Location) -> DataFrame:
        return self.root.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _overlaid(
        self,
        base_rows: DataFrame,
        delta_versions: list[Location],
        key_filter: RowFilter,
    ) -> DataFrame:
        changed_keys = self._scan(*delta_versions).select(*self.keys)
        unchanged, matched = (
            base_rows.join(changed_keys, list(self.keys), how)
            for how in ("left_anti", "left_semi")
        )
        if self.precedence:
            return self._winners(
                key_filter(self._scan(*delta_versions)).unionByName(matched)
            ).unionByName(unchanged)
        return self._merged(delta_versions, key_filter).unionByName(unchanged)

    def _merged(
        self, versions: list[Location], key_filter: RowFilter = _identity
    ) -> DataFrame:
        if len(versions) == 1:
            return key_filter(self._scan(*versions))
        return self._winners(
            key_filter(
                _union_with_version_number(
                    [self._scan(version) for version in versions]
                )
            )
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            rows,
            self.keys,
            self.precedence or ["_version"],
            self.pick,
            self.schema.names,
        )


def _union_with_version_number(version_dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            rows.withColumn("_version", F.lit(index))
            for index, rows in enumerate(version_dfs)
        ),
    )
