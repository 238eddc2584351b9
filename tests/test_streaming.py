"""Tests for streaming jobs, including restarts and recovery from lost checkpoint commits."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.cli import STREAMS
from barwright.queries import streams
from barwright.scaling import joins
from barwright.session import default_settings
from barwright.sources.tables import read_table, table_path
from barwright.streaming.indicators import KpiSnapshot, LiveCorrelations, RsiAlerts
from barwright.streaming.ingest import LatestBars, VendorFileIngest
from barwright.streaming.inputs import replay_table, watch_folder
from barwright.streaming.monitors import FeedLag, PriceAlerts
from barwright.streaming.quotes import RequestQuotes
from tests.builders import (
    make_arrow_table,
    at,
    make_bar,
    day,
    make_delivery,
    lists,
    collect_sorted_rows,
    series,
    table,
    make_vendor_file,
)
from tests.comparison import assert_same_rows, run_sql
from tests.counters import count_rows_read


class LandingZone:
    """Input directories where tests write files for a streaming source to read."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root

    def drop(self, name: str, rows: pa.Table | list[dict]):
        folder = self.root / name
        folder.mkdir(parents=True, exist_ok=True)
        rows = make_arrow_table(name, rows) if isinstance(rows, list) else rows
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")
        return watch_folder(self.spark, str(folder), name, files_per_batch=1)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize("name", STREAMS)
def test_job_recovers_from_crash_between_batch_and_commit(
    spark, odd_dir, folder, landing, name
):
    job_class, static_sources, streaming_sources = STREAMS[name]
    tables = {
        source: pq.read_table(table_path(odd_dir, source))
        for source in streaming_sources
    }

    def run_job(select_rows):
        job = job_class(
            folder, *(read_table(spark, odd_dir, lookup) for lookup in static_sources)
        )
        return job.catch_up(
            *(
                landing.drop(source, select_rows(rows))
                for source, rows in tables.items()
            )
        )

    run_job(lambda rows: rows[len(rows) // 2 :])
    for commit in Path(folder.path, "checkpoint", "commits").iterdir():
        commit.unlink()
    result = run_job(lambda rows: rows[: len(rows) // 2])

    reference_sql = getattr(streams, f"STREAM_{name.replace('-', '_').upper()}_SQL")
    assert_same_rows(result, run_sql(reference_sql, odd_dir))


def test_stored_table_is_replayed_in_multiple_batches(spark, odd_dir, folder):
    query = FeedLag(folder).start(
        replay_table(spark, odd_dir, "bar_feed", batches=4), availableNow=True
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4


def test_batches_clean_up_scratch_folders(spark, odd_dir, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    inputs = [
        replay_table(spark, odd_dir, name, batches=2)
        for name in ("page_requests", "bar_feed")
    ]
    paths_before = set(checkpoint_dir.iterdir())
    assert not RequestQuotes(folder).catch_up(*inputs).isEmpty()
    assert set(checkpoint_dir.iterdir()) == paths_before


def make_page_request(request_id: int, ticker: str | None, requested_at) -> dict:
    return {"request_id": request_id, "ticker": ticker, "requested_at": requested_at}


def test_finding_affected_requests_does_not_scan_stored_prices(spark, folder, landing):
    prices = [
        make_delivery(i, f"T{i % 500}", day(0), i, at(day(0), 9, i / 10))
        for i in range(100_000)
    ]
    job = RequestQuotes(folder)
    feed = landing.drop("bar_feed", prices)
    with default_settings(spark, {"parquet.page.row.count.limit": 500}):
        job.catch_up(
            landing.drop("page_requests", [make_page_request(1, "T0", at(day(0), 10))]),
            feed,
        )
        requests = [
            make_page_request(i, "T1", at(day(0), 9, 10 * i)) for i in range(2, 1_000)
        ]
        next_inputs = landing.drop("page_requests", requests), landing.drop(
            "bar_feed", prices
        )
        rows_read = count_rows_read(spark, lambda: job.catch_up(*next_inputs))

    # Three scans of the new batch (write, time range, time slots), plus one of each batch to look up quotes.
    assert 5 * len(prices) <= rows_read < 5.5 * len(prices)
    assert collect_sorted_rows(
        job.result().filter("request_id IN (1, 360)"), "request_id", "close"
    ) == [(1, 36_000), (360, 35_501)]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["few slots", "many slots"]
)
def test_quotes_handle_malformed_requests_and_late_prices(
    folder, landing, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # The duplicate and incomplete rows are synthetic.
    requests = [
        *[make_page_request(1, "ACME", at(day(1), 0, 60))] * 2,
        make_page_request(2, None, at(day(1), 10)),
        make_page_request(3, "ACME", None),
        make_page_request(4, "BOLT", at(day(1), 10)),
    ]
    late_prices = [
        *[make_delivery(1, "ACME", day(1), 5, at(day(0), 23.9))] * 2,
        make_delivery(2, None, day(1), 6, at(day(1), 10)),
        make_delivery(3, "BOLT", day(1), None, at(day(1), 10)),
        make_delivery(4, "BOLT", day(1), 7, None),
        make_delivery(5, "BOLT", day(0), 8, at(day(1), 10)),
    ]
    batches = [
        (requests, [], [(1, None), (2, None), (4, None)]),
        ([], [], [(1, None), (2, None), (4, None)]),
        ([], late_prices, [(1, 5), (2, None), (4, None)]),
        (
            [make_page_request(5, "ACME", at(day(1), 0))],
            [],
            [(1, 5), (2, None), (4, None), (5, 5)],
        ),
    ]
    for batch_requests, prices, expected in batches:
        quotes = RequestQuotes(folder).catch_up(
            landing.drop("page_requests", batch_requests),
            landing.drop("bar_feed", prices),
        )
        assert collect_sorted_rows(quotes, "request_id", "close") == expected


def test_rejected_lines_are_quarantined_with_their_reason(spark, folder, landing):
    # The malformed lines are synthetic.
    files = [
        make_vendor_file(7, "ACME", "Date,Close\n2024-13-01,1\n2024-01-01,1"),
        make_vendor_file(8, "UNTRACKED", "Date,Close\nbroken"),
    ]
    job = VendorFileIngest(folder, table(spark, "universes", lists(["ACME"], ["ACME"])))
    assert job.catch_up(landing.drop("vendor_files", files)).count() == 1
    assert collect_sorted_rows(job.quarantine()) == [
        (7, "ACME", 2, "2024-13-01,1", "bad_date")
    ]


def test_superseding_bar_retracts_alert(folder, landing):
    job = RsiAlerts(folder)
    active_alerts = job.catch_up(
        landing.drop("bars", series(ACME=[10, 9], BOLT=[10, 9]))
    )
    assert collect_sorted_rows(active_alerts, "ticker", "action") == [
        ("ACME", "buy"),
        ("BOLT", "buy"),
    ]

    active_alerts = job.catch_up(
        landing.drop("bars", [make_bar("ACME", day(1), 11, volume=2_000)])
    )
    assert collect_sorted_rows(active_alerts, "ticker", "action") == [("BOLT", "buy")]
    assert collect_sorted_rows(job.alerts.read(), "ticker", "standing") == [
        ("ACME", False),
        ("BOLT", True),
    ]


def test_snapshot_reflects_new_bars_and_corrected_historical_peak(
    spark, folder, landing
):
    job = KpiSnapshot(
        folder, table(spark, "bars", series(ACME=[100, 200, *[50] * 50], BOLT=[1]))
    )
    steps = [
        (make_delivery(1, "ACME", day(52), 50, at(day(52), 15)), (day(52), 50, -75)),
        (make_delivery(3, "ACME", day(53), 40, at(day(53), 16)), (day(53), 40, -80)),
        (make_delivery(2, "ACME", day(53), 99, at(day(53), 15)), (day(53), 40, -80)),
        (make_delivery(4, "ACME", day(1), 20, at(day(54), 15)), (day(53), 40, -60)),
    ]
    for delivery, expected in steps:
        snapshot = job.catch_up(landing.drop("bar_feed", [delivery]))
        assert collect_sorted_rows(snapshot, "date", "close", "max_drawdown") == [
            (day(0), 1, 0),
            expected,
        ]


def test_snapshot_applies_corrections_when_tickers_exceed_broadcast_threshold(
    spark, folder, landing
):
    tickers = [f"T{i:02d}" for i in range(20)]
    job = KpiSnapshot(
        folder,
        table(spark, "bars", series(**dict.fromkeys(tickers, [100, 800, *[50] * 40]))),
    )
    for batch_id, peak in enumerate([500, 400, 200]):
        timestamp = at(day(50), batch_id)
        corrections = [
            make_delivery(100 * batch_id + i, ticker, day(1), peak, timestamp)
            for i, ticker in enumerate(tickers)
        ]
        feed = landing.drop("bar_feed", corrections)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_sorted_rows(job.catch_up(feed), "ticker", "max_drawdown") == [
            (ticker, -75) for ticker in tickers
        ]


def test_stream_restart_across_compaction_keeps_latest_versions(folder, landing):
    deliveries = [
        make_delivery(i, "ACME", day(i % 3), i, at(day(5), 20 - i)) for i in range(19)
    ]
    for chunk in (deliveries[:17], deliveries[17:]):
        job = LatestBars(folder)
        input_streams = [landing.drop("bar_feed", [delivery]) for delivery in chunk]
        stored_bars = job.catch_up(input_streams[-1])
        assert job.store.bars.superseded()
        for commit in Path(folder.path, "checkpoint", "commits").glob("*16*"):
            commit.unlink()
    assert collect_sorted_rows(stored_bars, "date", "close") == [
        (day(0), 0),
        (day(1), 1),
        (day(2), 2),
    ]


@contextmanager
def only_buckets_of(ticker, dataset):
    """Temporarily corrupt every bucket except the ticker's, so reads without bucket pruning fail."""
    (bucket_id,) = dataset.root.spark.sql("SELECT pmod(hash(?), 8)", [ticker]).first()
    files = Path(dataset.root.path).glob("*8buckets-full/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if f"_{bucket_id:05d}." not in file.name
    }
    assert backups
    for file in backups:
        file.write_bytes(b"not to be opened")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


MARKET_BARS = series(
    **{
        ticker: [10, 12, 11, *[10 + len(ticker)] * 40]
        for ticker in ["ACME", "B", "CC", "DDD", "EEEEE"]
    }
)
UNIVERSES = lists(["B", "CC", "ACME"], ["B", "DDD"])


@pytest.mark.parametrize(
    ("job_class", "more", "history", "output", "written"),
    [
        (KpiSnapshot, [], "history", "snapshot", [("ACME", day(42))]),
        (
            LiveCorrelations,
            [UNIVERSES],
            "history",
            "correlations",
            [(1, "B"), (1, "CC")],
        ),
        (PriceAlerts, [], "base_closes", "alerts", [("ACME", day(1))]),
    ],
    ids=["snapshot", "correlations", "price alerts"],
)
def test_historical_correction_recomputes_only_affected_ticker(
    spark, folder, landing, job_class, more, history, output, written
):
    job = job_class(
        folder,
        table(spark, "bars", MARKET_BARS),
        *(table(spark, "universes", rows) for rows in more),
    )
    job.catch_up(
        landing.drop("bar_feed", [make_delivery(1, "B", day(42), 11, at(day(43), 1))])
    )
    with only_buckets_of("ACME", getattr(job, history)):
        job.catch_up(
            landing.drop(
                "bar_feed", [make_delivery(2, "ACME", day(1), 99, at(day(43), 2))]
            )
        )
    assert [
        row[:2]
        for row in collect_sorted_rows(
            spark.read.parquet(getattr(job, output).current().path)
        )
    ] == written


def test_new_bar_recomputes_alerts_only_for_affected_ticker(spark, folder, landing):
    job = RsiAlerts(folder)
    job.catch_up(landing.drop("bars", MARKET_BARS))
    with only_buckets_of("ACME", job.history), only_buckets_of("ACME", job.alerts):
        job.catch_up(landing.drop("bars", [make_bar("ACME", day(43), 1)]))
    assert collect_sorted_rows(spark.read.parquet(job.alerts.current().path)) == [
        ("ACME", day(43), "buy", 0, True)
    ]
