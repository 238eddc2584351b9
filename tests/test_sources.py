"""Tests for parsing and ingesting each vendor file format. All malformed files are synthetic."""

import bz2
import datetime
import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.operators import bars as operators
from barwright.plans.refresh import ingest_folders
from barwright.sources.tables import read_table, build_universe
from barwright.sources.vendor_files import (
    get_latest_downloaded_bars,
    parse_vendor_files,
)
from tests.builders import at, day, collect_sorted_rows, series, table, make_vendor_file
from tests.comparison import assert_same_rows


def parse_content(spark, content: str, *columns: str) -> list[tuple]:
    lines = parse_vendor_files(
        table(spark, "vendor_files", [make_vendor_file(1, "ACME", content)])
    )
    return collect_sorted_rows(lines, "line_no", *columns)


@pytest.mark.parametrize(
    "header",
    [
        "Date,Adj Close,Close,Volume",
        "\ufeffDATE,ADJ CLOSE, CLOSE ,VOLUME\r",
        '"Date","Close, adjusted","Close","Volume"',
        "Open,Adj Close,Close,Volume",
        "Price,Adj Close,Close,Volume\nTicker,ACME,ACME,ACME\nDate,,,",
        "\"('Date', '')\",\"('Adj Close', 'A,B')\",\"('Close', 'A,B')\",\"('Volume', 'A,B')\"",
        '"(\'Date\', \'\')",x,"(\'Close\', ""O\'HARA"")","(\'Volume\', ""O\'HARA"")"',
    ],
)
def test_all_header_formats_parse_to_same_bar(spark, header):
    [(_, *bar)] = parse_content(
        spark, f"{header}\n2024-01-01,1,2,3", "date", "open", "close", "volume"
    )
    assert bar == [day(0), None, 2.0, 3]


def test_parses_only_finite_decimal_numbers(spark):
    raw_values = [
        "-1.9",
        " 1e3 ",
        "9007199254740993",
        "1e30",
        "1e999",
        "inf",
        "NaN",
        "N/A",
        "",
        "5d",
        "0x1p3",
    ]
    content = "Date,Close,Volume\n" + "\n".join(
        f"2024-01-01,{text},{text}" for text in raw_values
    )
    values = [
        (close, volume)
        for _, close, volume in parse_content(spark, content, "close", "volume")
    ]
    assert values == [
        (-1.9, -1),
        (1e3, 1000),
        (2.0**53, 2**53 + 1),
        (1e30, None),
        *[(None, None)] * 7,
    ]


def test_preserves_line_numbers_and_validates_field_count_first(spark):
    content = "Date,Close\r\n\r\n2024-02-30,1\r\nnonsense\r\n2024-1-01,1\r\n2024-01-01T23:00:00-09:00,1\r\n"
    assert parse_content(spark, content, "status", "date", "close") == [
        (3, "bad_date", None, None),
        (4, "bad_width", None, None),
        (5, "bad_date", None, None),
        (6, "ok", day(0), 1.0),
    ]


def test_deduplication_keeps_latest_line_without_merging_columns(spark):
    files = [
        make_vendor_file(
            9, "ACME", "Date,Close,Open\n2024-01-01,1,1\n2024-01-02,1,1", fetched_day=1
        ),
        make_vendor_file(
            2, "ACME", "Date,Close\n2024-01-02,2\n2024-01-03,2", fetched_day=99
        ),
        make_vendor_file(
            3, "ACME", "Date,Close\n2024-01-03,4\n2024-01-03,3", fetched_day=99
        ),
        make_vendor_file(4, "acme", "Date,Close\n2024-01-03,5"),
    ]
    bars = get_latest_downloaded_bars(
        table(spark, "vendor_files", files), build_universe(spark, ["ACME"]), day(9)
    )
    assert collect_sorted_rows(bars, "date", "open", "close") == [
        (day(0), 1, 1),
        (day(1), None, 2),
        (day(2), None, 3),
    ]


def test_splitting_ticker_files_across_tasks_preserves_results(spark, sample_dir):
    files, universes = (
        read_table(spark, sample_dir, name) for name in ("vendor_files", "universes")
    )
    repartitioned = get_latest_downloaded_bars(
        files, universes, day(500), files_per_task=1
    )
    assert_same_rows(
        repartitioned, get_latest_downloaded_bars(files, universes, day(500))
    )


def test_lookback_includes_start_date_and_excludes_run_date(spark):
    bars = table(spark, "bars", series(ACME=range(6)))
    assert collect_sorted_rows(operators.filter_lookback(bars, day(4), 3), "date") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
    with pytest.raises(ValueError, match="at least one day"):
        operators.filter_lookback(bars, day(4), 0)


def test_unions_dataframes_with_different_columns_by_name(spark):
    first = spark.createDataFrame([("ACME", day(0), 7)], ["ticker", "date", "volume"])
    second = spark.createDataFrame(
        [(day(1), 2.0, "BRK.B")], ["date", "close", "ticker"]
    )
    bars = operators.union_bars([first, second])
    assert collect_sorted_rows(bars, "ticker", "date", "close", "volume") == [
        ("ACME", day(0), None, 7),
        ("BRK.B", day(1), 2, None),
    ]
    assert collect_sorted_rows(
        operators.filter_universe(bars, ["BRK.B", "acme"]), "ticker"
    ) == [("BRK.B",)]


def test_every_landed_file_is_read_or_quarantined(lake, tmp_path):
    csv_bytes = b'"Date","Close"\r\n"2024-01-01","3.5"\r\n2024-01-02,"1,5"'
    files = {
        "ticker=A/a.csv": csv_bytes,
        "ticker=B/b.csv.gz": gzip.compress(csv_bytes),
        "ticker=C/c.CSV.BZ2": bz2.compress(csv_bytes),
        "ticker=D/d.csv.gz": gzip.compress(csv_bytes)[:20],
        "ticker=E/e.parquet": csv_bytes,
        "stray.csv": csv_bytes,
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    ingest_folders(str(tmp_path), lake)
    assert collect_sorted_rows(lake.raw.read(), "ticker", "close") == [
        (ticker, 3.5) for ticker in "ABC"
    ]
    assert collect_sorted_rows(lake.rejected_lines.read(), "ticker", "reason") == [
        (None, "no_ticker_folder"),
        *((ticker, "bad_width") for ticker in "ABC"),
        *((ticker, "unreadable") for ticker in "DE"),
    ]


def test_ingest_preserves_exact_ticker_from_partition_directory(lake, tmp_path):
    for name in ("0700", " BRK.B", "A%2FB", "true"):
        (tmp_path / f"ticker={name}").mkdir()
    (tmp_path / "ticker=0700" / "old.csv").write_text(
        "Date,Close\n2024-01-01,1\n2024-01-01,1\nbroken"
    )
    (tmp_path / "ticker=0700" / "notes.txt").write_text("not a download")
    (tmp_path / "ticker=true" / "NEW.CSV").write_text(
        "date,volume,close\n2024-01-02,5,2"
    )
    timestamps_ns = pa.array([at(day(2), 0)], pa.timestamp("ns"))
    multiindex_columns = {
        "('Date', '')": timestamps_ns,
        "('Close', 'BRK.B')": [float("nan")],
        "Volume": [6.5],
    }
    pq.write_table(
        pa.table(multiindex_columns), tmp_path / "ticker= BRK.B" / "history.parquet"
    )
    tokyo_midnight = at(day(3), 0).replace(
        tzinfo=datetime.timezone(datetime.timedelta(hours=9))
    )
    tz_aware_columns = {"Close": [4], "Date": [tokyo_midnight]}
    pq.write_table(
        pa.table(tz_aware_columns), tmp_path / "ticker=A%2FB" / "history.parquet"
    )

    assert ingest_folders(str(tmp_path), lake) == 5
    assert collect_sorted_rows(
        lake.raw.read(), "date", "ticker", "close", "volume"
    ) == [
        (day(0), "0700", 1, None),
        (day(0), "0700", 1, None),
        (day(1), "true", 2, 5),
        (day(2), " BRK.B", None, 6),
        (day(3), "A/B", 4, None),
    ]
    rejected = lake.rejected_lines.read()
    assert collect_sorted_rows(rejected, "ticker", "line", "reason") == [
        ("0700", None, "unknown_format"),
        ("0700", "broken", "bad_width"),
    ]
