"""Publication records stored in the lake, and dashboard queries over the published tables.

Readers need only the lake's location: no catalog, input tables or recomputation.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.views import (
    build_universe_axes,
    wide_correlation_matrix,
    with_heatmap_rows,
)
from barwright.locations import Location
from barwright.operators import serving
from barwright.operators.bars import filter_universe
from barwright.scaling.joins import salted_join
from barwright.schemas import INPUT_SCHEMAS
from barwright.sources.datasets import MissingDataset, read_side_table, read_version
from barwright.sources.tables import build_universe


def get_published_versions(root: Location) -> dict[str, Location]:
    """Return each table's version folder in the latest publication, or an empty dict if nothing is published."""
    records = _list_publication_records(root)
    manifest = json.loads(records[-1].read_text()) if records else {}
    return {
        table: root / "clean" / table / version for table, version in manifest.items()
    }


def record_publication(root: Location, versions: Mapping[str, Location]) -> None:
    """Atomically switch the lake's readers to the given versions. Other tables are unchanged."""
    manifest = {
        table: version.name
        for table, version in {**get_published_versions(root), **versions}.items()
    }
    sequence_number = (
        max((int(record.name) for record in _list_publication_records(root)), default=0)
        + 1
    )
    (root / "published" / f"{sequence_number:08d}").create_text(json.dumps(manifest))


def _list_publication_records(root: Location) -> list[Location]:
    return [
        record for record in (root / "published").children() if record.name.isdigit()
    ]


class PublishedLake:
    """A read-only view of a lake, pinned to the versions published when this instance was created."""

    def __init__(self, root: Location):
        self.root = root
        self._versions = get_published_versions(root)
        if not self._versions:
            raise MissingDataset(f"nothing is published at {root.path}")

    def table(self, name: str) -> DataFrame:
        """Read the full ``kpis`` or ``correlations`` table."""
        return read_version(self._version(name))

    def lists(self) -> DataFrame:
        """Return the ticker universes used to compute the published correlations."""
        return read_side_table(
            self._version("correlations"), "lists", INPUT_SCHEMAS["universes"]
        )

    def ticker_history(self, ticker: str) -> DataFrame:
        """Return a ticker's rows in date order, scanning only its bucket."""
        bucket = read_version(
            self._version("kpis"), tickers=build_universe(self.root.spark, [ticker])
        )
        return serving.ticker_history(bucket, ticker)

    def heatmap(self, universe_id: int) -> DataFrame:
        """Return a universe's correlation matrix, with one row and one column per ticker."""
        return wide_correlation_matrix(
            self.table("correlations"), self.lists(), universe_id
        )

    def dashboards(self) -> DataFrame:
        """Return the latest summary metrics and heatmap row for each ticker in each universe."""
        universes = self.lists()
        latest_metrics = (
            filter_universe(self.table("kpis"), universes)
            .groupBy("ticker")
            .agg(
                F.count("*").alias("rows"),
                F.max_by(F.struct(*serving.SUMMARY_COLUMNS), "date").alias("latest"),
            )
        )
        axes = build_universe_axes(universes)
        summaries = salted_join(axes, latest_metrics, ["ticker"], "left").select(
            "universe_id",
            "ticker",
            "row_no",
            F.zeroifnull("rows").alias("history_rows"),
            "latest.*",
        )
        return with_heatmap_rows(summaries, self.table("correlations"), axes)

    def _version(self, table: str) -> Location:
        if table not in self._versions:
            raise MissingDataset(f"{table} is not published at {self.root.path}")
        return self._versions[table]
