"""All pages, URLs and corrupt archives in these tests are synthetic."""

import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.compare import collect_sorted_rows
from tillhouse.llm import queries, warc
from tillhouse.runtime.scratch import materialize

PAGES = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.string(),
    }
)
WARC_LIKE_PAYLOAD = "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/1.\r\n"


def write_pages(output_dir, rows):
    pq.write_table(
        pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES),
        output_dir / "pages.parquet",
    )
    return str(output_dir)


def record(kind, record_id, *concurrent_ids, block=b""):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"warc-record-id: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_page(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        WARC_LIKE_PAYLOAD,
        "long " * 1_000_000,
    ]
    rows = [
        (n, ["http://a.example/x y\r\nWARC-Type: x", None][n % 2], html, "clash")
        for n, html in enumerate(htmls)
    ]
    result = queries.archive_round_trip(
        spark, write_pages(tmp_path, [*rows, rows[2], (None, "", large_html)])
    )
    expected = [
        (
            n,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 2) if n in (0, 1, None) else ("response", None)),
            1,
        )
        for n, payload in zip(
            [*range(9), None], ((html or "").encode() for html in [*htmls, large_html])
        )
    ]
    assert collect_sorted_rows(result) == expected


def test_writes_standard_gzipped_warc_files(spark, tmp_path):
    pages = spark.read.parquet(
        write_pages(tmp_path, [(1, "http://a.example/", "héllo")]) + "/pages.parquet"
    )
    warc.write_archives(pages, str(tmp_path / "out"))
    remaining = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("part-*.gz")
    )
    blocks = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(
            re.fullmatch(
                rb"(?s)WARC/1\.1\r\n.*WARC-Date: .*Content-Length: (\d+)", header
            )[1]
        )
        assert remaining[length : length + 4] == b"\r\n\r\n"
        blocks.append(remaining[:length])
        remaining = remaining[length + 4 :]
    assert (
        blocks[0].startswith(b"GET ")
        and blocks[1].endswith("\r\n\r\nhéllo".encode())
        and len(blocks) == 3
    )


def test_joins_records_across_files_in_both_directions_and_keeps_orphans(
    spark, tmp_path
):
    binary_payload = bytes(range(256))
    records_by_file = [
        [
            record("warcinfo", "info"),
            record("request", "q1", "r1"),
            record("response", "r2", "q2"),
            record("request", "q9"),
        ],
        [
            record("metadata", "m1", "q1"),
            record("metadata", "m2", "gone", "r1"),
            record("request", "q2"),
        ],
        [
            record("response", "r1", block=binary_payload),
            record("request", "q1", "r1"),
            record("revisit", "r3"),
        ],
    ]
    for file_index, records in enumerate(records_by_file):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    captures = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    result = captures.selectExpr(
        "capture_id",
        "response.payload",
        "requests.record_id AS q",
        "metadata.record_id AS m",
    )
    assert collect_sorted_rows(result) == [
        ("<q9>", None, ["<q9>"], []),
        ("<r1>", binary_payload, ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", b"", ["<q2>"], []),
        ("<r3>", b"", [], []),
    ]


def test_concurrent_to_chains_resolve_to_nearest_response_in_either_direction(
    spark, tmp_path
):
    records = [
        record("response", "r1"),
        record("metadata", "m1", "r1", "q1"),
        record("request", "q1"),
        record("metadata", "midway", "q1", "m2"),
        record("metadata", "m2"),
        record("request", "q2", "m2"),
        record("response", "r2", "q2"),
        record("request", "loop1", "loop1", "loop2"),
        record("metadata", "loop2", "loop1"),
    ]
    (tmp_path / "chain.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        captures.selectExpr(
            "capture_id", "requests.record_id AS q", "metadata.record_id AS m"
        )
    ) == [
        ("<loop1>", ["<loop1>"], []),
        ("<loop2>", [], ["<loop2>"]),
        ("<r1>", ["<q1>"], ["<m1>", "<midway>"]),
        ("<r2>", ["<q2>"], ["<m2>"]),
    ]


@pytest.mark.parametrize(
    "content", [record("response", "r", block=b"12345678")[:-8], b"no archive\r\n\r\n"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(record("request", "q") + content)
    with pytest.raises(PythonException, match="broken.warc"):
        warc.read_records(spark, str(tmp_path), compressed=False).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert queries.archive_round_trip(spark, write_pages(tmp_path, [])).isEmpty()
