"""Run Barwright's jobs and queries. Any scheduler can call these; a failure exits non-zero."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barwright.locations import Location
from barwright.plans import refresh as stages
from barwright.plans.feed import BarStore, split_into_monthly_batches
from barwright.plans.lake import Lake
from barwright.plans.published import PublishedLake
from barwright.plans.snapshots import SnapshotTable
from barwright.plans.validation import validate as validate_bars
from barwright.queries.listing import discover_queries
from barwright.schemas import BARS_SCHEMA
from barwright.session import build_session
from barwright.settings import LOOKBACK_DAYS
from barwright.sources.datasets import Dataset, MissingDataset
from barwright.sources.tables import read_table
from barwright.streaming.indicators import KpiSnapshot, LiveCorrelations, RsiAlerts
from barwright.streaming.ingest import LatestBars, VendorFileIngest
from barwright.streaming.inputs import watch_folder
from barwright.streaming.monitors import FeedLag, IntradayCandles, PriceAlerts
from barwright.streaming.quotes import RequestQuotes

log = logging.getLogger("barwright")

# Streaming job name -> (job class, static input tables, streaming input tables).
STREAMS = {
    "vendor-files": (VendorFileIngest, ["universes"], ["vendor_files"]),
    "latest-bars": (LatestBars, [], ["bar_feed"]),
    "kpi-snapshot": (KpiSnapshot, ["bars"], ["bar_feed"]),
    "correlations": (LiveCorrelations, ["bars", "universes"], ["bar_feed"]),
    "rsi-alerts": (RsiAlerts, [], ["bars"]),
    "intraday-candles": (IntradayCandles, ["trading_days"], ["bar_feed"]),
    "price-alerts": (PriceAlerts, ["bars"], ["bar_feed"]),
    "feed-lag": (FeedLag, [], ["bar_feed"]),
    "request-quotes": (RequestQuotes, [], ["page_requests", "bar_feed"]),
}

ARGUMENTS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, each named <table>.parquet",
    },
    "--lake": {"required": True, "help": "root folder of the raw and clean layers"},
    "--database": {"default": "market", "help": "database of the published tables"},
    "--as-of": {
        "type": datetime.date.fromisoformat,
        "help": "day of the run; by default today in UTC",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "calendar days of history",
    },
    "--stop-after": {
        "choices": stages.STAGES,
        "default": stages.STAGES[-1],
        "help": "last stage to run",
    },
    "--raw": {"help": "Parquet bars to use in place of the lake's raw layer"},
    "--landing": {"required": True, "help": "folder in which new files land"},
    "--output": {"required": True, "help": "root folder of what the job stores"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one batch",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a query's parameter",
    },
    "--save": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "--days": {
        "type": datetime.date.fromisoformat,
        "nargs": "+",
        "help": "by default all days with downloads",
    },
    "ticker": {"help": "the ticker, exactly as it is written in the bars"},
    "universe_id": {"type": int, "help": "the number of the list"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full daily refresh, or resume an incomplete run."""
    inputs = _read_tables(spark, args, ["vendor_files", "universes"])
    period = _resolve_as_of_date(args), args.lookback_days
    _print_counts(
        stages.refresh(
            *inputs, _open_lake(spark, args), *period, stop_after=args.stop_after
        )
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw layer from the vendor files."""
    inputs = _read_tables(spark, args, ["vendor_files", "universes"])
    _print_counts(
        {
            "raw": stages.extract(
                *inputs,
                _open_lake(spark, args),
                _resolve_as_of_date(args),
                args.lookback_days,
            )
        }
    )


def ingest_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw layer from ticker=<T> folders of CSV and Parquet downloads."""
    _print_counts({"raw": stages.ingest_folders(args.landing, _open_lake(spark, args))})


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the raw layer's schema and keys."""
    lake = _open_lake(spark, args)
    stages.check_raw_layer(
        Location(spark, args.raw) if args.raw else lake.raw.current(), lake
    )


def transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the clean layer from the raw layer."""
    lake = _open_lake(spark, args)
    raw = (
        spark.read.schema(BARS_SCHEMA).parquet(args.raw)
        if args.raw
        else lake.raw.read()
    )
    stages.transform(raw, *_read_tables(spark, args, ["universes"]), lake)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the clean layer as the kpis and correlations tables."""
    _print_counts(dict(stages.load(_open_lake(spark, args)).collect()))


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a ticker's indicator history from the lake's published data."""
    _save_or_show(
        PublishedLake(Location(spark, args.lake)).ticker_history(args.ticker), args
    )


def heatmap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a universe's correlation matrix from the lake's published data."""
    _save_or_show(
        PublishedLake(Location(spark, args.lake)).heatmap(args.universe_id), args
    )


def dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query every universe's KPIs and heatmap from the lake's published data."""
    _save_or_show(PublishedLake(Location(spark, args.lake)).dashboards(), args)


def snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill point-in-time KPI snapshots using only the downloads available as of each date."""
    inputs = _read_tables(spark, args, ["vendor_files", "universes"])
    _print_counts(
        {
            "snapshots": SnapshotTable(Location(spark, args.output))
            .rebuild(*inputs, args.days)
            .count()
        }
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the lake's superseded versions, which a retention job may remove."""
    for folder in _open_lake(spark, args).superseded():
        print(folder.path)


def superseded_outputs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded versions under the output root of a feed or streaming job."""
    for root in Location(spark, args.output).children():
        for folder in Dataset(root).superseded():
            print(folder.path)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the bars into accepted and quarantined rows."""
    inputs = _read_tables(spark, args, ["bars", "trading_days", "listings"])
    _print_counts(validate_bars(*inputs, Dataset(Location(spark, args.output))).faults)


def merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into a bar store, seeding a new store from the bars table."""
    store = BarStore(Location(spark, args.output))
    if not store.bars.exists():
        store.seed(read_table(spark, args.data, "bars"))
    for batch in split_into_monthly_batches(read_table(spark, args.data, "bar_feed")):
        store.merge(batch)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in <landing>/<table>."""
    job_class, static_tables, streaming_tables = STREAMS[args.job]
    job = job_class(
        Location(spark, args.output), *_read_tables(spark, args, static_tables)
    )
    streams = [
        watch_folder(spark, f"{args.landing}/{name}", name, args.files_per_batch)
        for name in streaming_tables
    ]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    query_fn = discover_queries()[args.name]
    _save_or_show(
        query_fn(
            spark,
            args.data,
            **dict(_parse_parameter(query_fn, text) for text in args.set),
        ),
        args,
    )


COMMANDS = {
    refresh: [
        "--data",
        "--lake",
        "--database",
        "--as-of",
        "--lookback-days",
        "--stop-after",
    ],
    extract: ["--data", "--lake", "--as-of", "--lookback-days"],
    ingest_folders: ["--landing", "--lake"],
    check: ["--lake", "--raw"],
    transform: ["--data", "--lake", "--raw"],
    load: ["--lake", "--database"],
    history: ["ticker", "--lake", "--save"],
    heatmap: ["universe_id", "--lake", "--save"],
    dashboards: ["--lake", "--save"],
    snapshots: ["--data", "--output", "--days"],
    superseded: ["--lake", "--database"],
    superseded_outputs: ["--output"],
    validate: ["--data", "--output"],
    merge_feed: ["--data", "--output"],
    stream: ["job", "--data", "--landing", "--output", "--every", "--files-per-batch"],
    query: ["name", "--data", "--set", "--save"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, database=ARGUMENTS["--database"]["default"])
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (stages.RawLayerRefused, MissingDataset, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _read_tables(
    spark: SparkSession, args: argparse.Namespace, names: Sequence[str]
) -> list[DataFrame]:
    return [read_table(spark, args.data, name) for name in names]


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(Location(spark, args.lake), args.database)


def _resolve_as_of_date(args: argparse.Namespace) -> datetime.date:
    return args.as_of or datetime.datetime.now(datetime.UTC).date()


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}\t{count}")


def _parse_parameter(
    query_fn: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of the parameter's default."""
    name, _, raw_value = assignment.partition("=")
    _, _, *parameters = inspect.signature(query_fn).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if name not in defaults:
        raise SystemExit(
            f"{query_fn.__name__} has no parameter {name!r}; it takes {list(defaults)}"
        )
    parsers = {
        datetime.date: datetime.date.fromisoformat,
        tuple: lambda value: value.split(","),
    }
    param_type = type(defaults[name])
    return name, parsers.get(param_type, param_type)(raw_value)
