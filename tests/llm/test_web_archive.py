import datetime
import gzip
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm.capture_index import surt_key
from barwright.llm.files import AtomicFileWriter, RangeReader
from barwright.llm.warc_records import Record
from barwright.llm.web_archive import WebArchive, page_prefix
from barwright.locations import Location
from barwright.session import default_settings
from tests.llm.corpus import prose, make_df

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = datetime.datetime(2025, 10, 1, 12, tzinfo=datetime.UTC)

# All pages and URLs are synthetic test data.
COMMON = prose(80, 0)
JUST_ENOUGH = "é" * 50
TOO_SMALL = "y" * 99
ROWS = [
    *(
        (
            page_id,
            f"https://site{page_id % 7}.example.org/{page_id}",
            prose(40, page_id),
        )
        for page_id in range(100, 400)
    ),
    *((page_id, "http://mirror.example.com/", COMMON) for page_id in range(500, 650)),
    (9, "http://first.example.net/a b\r\nc", COMMON),
    (9, "http://first.example.net/a b\r\nc", COMMON),
    (None, None, COMMON),
    (10, None, JUST_ENOUGH),
    (11, "", JUST_ENOUGH),
    (11, "", JUST_ENOUGH),
    (12, "not a url   漢", TOO_SMALL),
    (13, "//?#", TOO_SMALL),
    (14, "http://example.org/null", None),
    (15, "http://example.org/empty", ""),
    (16, "http://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (17, "http://example.org/long", prose(400_000, 1)),
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    folder = Location(spark, str(path))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        WebArchive.write(
            make_df(spark, ROWS, PAGES_SCHEMA),
            folder,
            NOON,
            file_bytes=20_000,
            lines_per_block=4,
        )
    return path, WebArchive.open(folder.qualified())


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    keys = {
        "https://www.News.example.org:443/a?y=1&x=2#top": "org,example,news)/a?x=2&y=1",
        "http://someone@example.org:8080": "org,example:8080)/",
        " example.org./a b ": "org,example)/a%20b",
        None: ")/",
    }
    assert list(
        spark.range(1).select([surt_key(F.lit(url)) for url in keys]).first()
    ) == list(keys.values())


def test_fetch_returns_every_page_with_full_payload(spark, written):
    fetched_df = written[1].fetch(
        make_df(spark, ROWS, PAGES_SCHEMA).select(page_prefix().alias("prefix"))
    )
    expected = Counter()
    for page_id, _, html in ROWS:
        canonical_id = {COMMON: 9, JUST_ENOUGH: 10}.get(html)
        original_id = None if page_id in (None, canonical_id) else canonical_id
        expected[
            page_id,
            "revisit" if original_id else "response",
            original_id,
            (html or "").encode(),
        ] += 1
    assert Counter(map(tuple, fetched_df.drop("url").collect())) == expected


def test_prefix_scan_returns_all_captures_for_domain(spark, written):
    archive = written[1]
    assert len(archive.parts) > 1
    assert [
        record.page_id for record in archive.captures("org,example,site3)")
    ] == list(range(101, 400, 7))
    assert {record.payload for record in archive.captures("com,")} == {COMMON.encode()}
    prefixes_df = spark.sql("VALUES ('org,example,site'), ('zz'), ('!'), (NULL)").toDF(
        "prefix"
    )
    assert sorted(row.page_id for row in archive.fetch(prefixes_df).collect()) == list(
        range(100, 400)
    )


def test_point_lookup_reads_only_sparse_index_cdx_block_and_record(
    written, monkeypatch
):
    file_names, original_read = [], RangeReader.read
    monkeypatch.setattr(
        RangeReader,
        "read",
        lambda *args: file_names.append(args[1]) or original_read(*args),
    )
    assert [
        record.page_id for record in written[1].captures("org,example,site5)/250 ")
    ] == [250]
    read_counts = Counter(name.split(".", 1)[1] for name in file_names)
    assert (
        read_counts["warc.gz"] == 1
        and read_counts["idx"] <= 2
        and read_counts["cdx.gz"] <= 2
    )


def test_files_are_valid_warc_and_revisits_reference_responses(written):
    records = []
    for file in written[0].glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, data = data.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            records.append(dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode())))
            data = data[int(records[-1]["Content-Length"]) + 4 :]
    assert (
        len({record["WARC-Record-ID"] for record in records})
        == len(records)
        == len(ROWS)
    )
    by_key = {record["Capture-Key"]: record for record in records}
    assert {record["WARC-Date"] for record in records} == {"2025-10-01T12:00:00Z"}
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        original = by_key[revisit["Refers-To-Capture-Key"]]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_decode_rejects_payload_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        Record.decode(
            Record("key", 1, None, "0" * 64, b"altered").encode("2025-10-01T12:00:00Z")
        )


def test_retry_does_not_modify_published_file(tmp_path):
    def start_write(content):
        writer = AtomicFileWriter(f"file:{tmp_path}", "part", ".bin")
        writer.append(content)
        return writer

    start_write(b"lost executor")
    names = [
        start_write(content).publish()
        for content in (b"first", b"first", b"other order")
    ]
    assert [(tmp_path / name).read_bytes() for name in names] == [
        b"first",
        b"first",
        b"other order",
    ]
    assert len(list(tmp_path.glob("*.bin"))) == 2


def test_empty_archive_returns_no_rows(spark, folder):
    archive = WebArchive.write(make_df(spark, [], PAGES_SCHEMA), folder, NOON)
    assert archive.fetch(spark.sql("SELECT '' AS prefix")).isEmpty()
