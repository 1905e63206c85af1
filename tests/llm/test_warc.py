"""WARC read and write tests, using synthetic pages and intentionally corrupted archives."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from http.client import parse_headers
from io import BytesIO
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fridayrank.llm.jobs import archive_pages
from fridayrank.llm.statements import ARCHIVE_INDEX_SQL
from fridayrank.llm.warc import ARCHIVE_BYTES, open_with_pyarrow, read_warc, write_warc
from fridayrank.llm.warc_format import (
    compute_digest,
    format_record,
    compress_gzip_member,
    read_records,
)
from tests.compare import assert_matches_sql, assert_rows_equal, values
from tests.llm.made_up import make_edge_case_tables

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block, **headers):
    return format_record({"WARC-Type": "resource", **headers}, block)


def read(*members, **options):
    return list(read_records(BytesIO(b"".join(members)), **options))


@given(
    st.lists(
        st.binary()
        | st.sampled_from([make_warc_record(b"inner"), Random(0).randbytes(200_000)])
    )
)
def test_arbitrary_blocks_round_trip_with_offsets(blocks):
    members = [compress_gzip_member(make_warc_record(block)) for block in blocks]
    offsets = [sum(map(len, members[:n])) for n in range(len(members))]
    actual = [
        (record.offset, record.payload, record.error) for record in read(*members)
    ]
    assert actual == [(*pair, None) for pair in zip(offsets, blocks, strict=True)]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            compress_gzip_member(make_warc_record(b"good").replace(b"good", b"evil")),
            "block digest mismatch",
        ),
        (
            compress_gzip_member(
                make_warc_record(b"x", **{"WARC-Payload-Digest": compute_digest(b"y")})
            ),
            "payload digest",
        ),
        (
            compress_gzip_member(
                make_warc_record(b"good").replace(b"Length: 4", b"Length: 3")
            ),
            "does not frame",
        ),
        (
            compress_gzip_member(
                make_warc_record(b"good").replace(b"Length: 4", b"Length: -4")
            ),
            "does not frame",
        ),
        (compress_gzip_member(b"no record"), "not a WARC record"),
        (compress_gzip_member(make_warc_record(b"good"))[:-20], "damaged gzip member"),
        (b"junk" * 50_000, "damaged gzip member"),
        (compress_gzip_member(make_warc_record(b"0" * 5000)), "more than 1000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    valid_member = compress_gzip_member(make_warc_record(b"sound"))
    before, corrupt, after = read(
        valid_member, damaged, valid_member, max_record_bytes=1000
    )
    assert error in corrupt.error and corrupt.offset == len(valid_member)
    assert (before.payload, after.payload, after.error) == (b"sound", b"sound", None)
    assert after.offset == len(valid_member + damaged)


def test_reads_format_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-block-digest: SHA-256:{digest}\r\nNote: one\r\n two\r\n"
    first, second = read(
        gzip.compress(f"{header}CONTENT-LENGTH:3\r\n\r\nabc\r\n\r\n".encode() * 2)
    )
    assert first == second
    assert (first.payload, first.headers["note"], first.error) == (
        b"abc",
        "one two",
        None,
    )


def test_writes_standard_gzip_and_deduplicates_payloads(
    spark, frame, tmp_path, many_partitions
):
    html = "<p>ü\0\r\n\r\nWARC/1.1</p>"
    rows = [
        (3, "http://a/ä b\r\n", html),
        (1, None, html),
        (2, "u", "tiny"),
        (4, "v", "tiny"),
    ]
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_warc(
        frame(rows, PAGES_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=5,
        captured_at=captured_at,
    )
    raw = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        raw.count(html.encode()),
        raw.count(b"WARC-Date: 2020-01-02T00:00:00Z"),
    ) == (1, 4)

    expected = [
        ("response", "urn:page:1", html.encode(), None),
        ("response", "u", b"tiny", None),
        ("response", "v", b"tiny", None),
        ("revisit", "http://a/%C3%A4%20b%0D%0A", b"", None),
    ]
    for open_file in (None, open_with_pyarrow):
        records = read_warc(spark, f"{tmp_path}/out", open_file=open_file)
        assert_rows_equal(
            records.select("record_type", "url", "payload", "error"), expected
        )
    revisit, _, original, _ = values(records, "headers", "url")
    assert revisit["warc-refers-to"] == original["warc-record-id"]


def test_multi_megabyte_page_round_trips(spark, tmp_path):
    pages = spark.range(0, 2, 1, 1).selectExpr(
        "id AS page_id",
        "'u' AS url",
        "repeat('x', CAST(17000000 * (1 - id) AS INT)) AS html",
    )
    write_warc(pages, f"{tmp_path}/out")
    sizes = read_warc(spark, f"{tmp_path}/out").selectExpr("length(payload)", "error")
    assert_rows_equal(sizes, [(17_000_000, None), (0, None)])
    error_records = read_warc(spark, f"{tmp_path}/out", max_record_bytes=1000).dropna(
        subset="error"
    )
    assert values(error_records, "error") == [
        "damaged gzip member: it holds more than 1000 bytes"
    ]


@pytest.mark.parametrize(
    ("archive_bytes", "n_files"), [(ARCHIVE_BYTES, 3), (1 << 30, 1)]
)
def test_large_pages_round_trip_through_hadoop_viewfs(
    spark, tmp_path, archive_bytes, n_files
):
    mount_key = f"fs.viewfs.mounttable.store{n_files}.link./pages"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    payloads = [base64.b64encode(Random(n).randbytes(36_000)) for n in range(2000)]
    pages = pa.table({"page_id": range(2000), "url": ["u"] * 2000, "html": payloads})
    pq.write_table(pages, tmp_path / "pages.parquet")
    pages = spark.read.parquet(f"{tmp_path}/pages.parquet").coalesce(1)
    output_dir = f"viewfs://store{n_files}/pages/out"
    write_warc(pages, output_dir, archive_bytes=archive_bytes)
    sizes = [path.stat().st_size for path in tmp_path.glob("out/*.warc.gz")]
    assert (
        len(sizes) == n_files and max(sizes) <= archive_bytes and sum(sizes) > 64 << 20
    )
    records = read_warc(spark, output_dir).selectExpr("md5(payload)", "error")
    assert_rows_equal(
        records, [(hashlib.md5(html).hexdigest(), None) for html in payloads]
    )


def test_archives_and_index_match_python_reference(spark, odd_corpus, tmp_path):
    pages = [
        (n, (html or "").encode()) for n, _, html in make_edge_case_tables()["pages"]
    ]
    expected = []
    for page_id, payload in pages:
        original_id = min(
            n
            for n, other_payload in pages
            if other_payload == payload and n is not None
        )
        type_and_ref = (
            ("response", None)
            if page_id in (original_id, None)
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_rows_equal(
        archive_pages(spark, odd_corpus, output_dir=str(tmp_path)), expected
    )

    stored_records = []
    for path in tmp_path.glob("warc/*.warc.gz"):
        with gzip.open(path) as archive:
            while archive.readline() == b"WARC/1.1\r\n":
                headers = parse_headers(archive)
                block = archive.read(int(headers["Content-Length"]) + 4)[:-4]
                stored_records.append(
                    (headers["WARC-Type"], block.partition(b"\r\n\r\n")[2])
                )
    pairs = zip(expected, pages, strict=True)
    assert sorted(stored_records) == sorted(
        (row[3], page[1] * (row[4] is None)) for row, page in pairs
    )


@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_index_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_sql(archive_pages(spark, corpus_dir), ARCHIVE_INDEX_SQL, corpus_dir)
