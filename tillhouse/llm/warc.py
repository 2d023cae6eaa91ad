"""Web archives (WARC 1.1, ISO 28500): writing pages, reading records and assembling captures.

A capture is a response or revisit record plus the request and metadata records linked to it by
`WARC-Concurrent-To`. Linked records can appear in any file and any order, so assembly requires a join.

All I/O uses Spark's built-in readers and writers, so any Spark-supported file system works, failed
tasks leave no partial files, and compressed archives are streamed rather than loaded into memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import SLICE_SIZE, iter_slices, map_batches
from tillhouse.llm.text import as_bytes
from tillhouse.operators.joins import join_group_summary, broadcast_if_small
from tillhouse.operators.unions import union_all
from tillhouse.runtime.scratch import materialize, release_materialized

RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "head string, payload binary, payload_bytes long, payload_digest string, declared_digest string"
)
BLANK_LINE = b"\r\n\r\n"
# Archives are streamed in chunks split on this delimiter. Only Content-Length gives the true end of a record.
LIKELY_BOUNDARY = "\r\n\r\nWARC/1."


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    records_per_file: int = 60_000,
) -> None:
    """Write each page (`page_id`, `url`, `html`) as a capture to gzipped archives in a new directory.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the largest id, then URL, is the response and the rest are revisits.
    Null ids sort lowest. The metadata record stores the id unless it is null. A null URL is written
    as `about:blank`, and spaces, tabs and line breaks in URLs are percent-encoded. Duplicate rows
    produce identical record ids and are read back as one capture. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        F.struct("page_id", url.alias("url")).alias("page"),
        html.alias("html"),
        F.sha1(html).alias("digest"),
    )
    originals = materialize(
        captures.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", _record_id("capture", F.col("original")).alias("original_id"))
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        join_group_summary(captures, broadcast_if_small(originals), ["digest"])
        .withColumn("capture_id", _record_id("capture", F.col("page")))
        .select(
            F.explode(
                F.array(
                    _build_request(date),
                    _build_response_or_revisit(date),
                    _metadata(date),
                )
            )
        )
    )
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(
        output_dir, compression="gzip", lineSep=BLANK_LINE.decode()
    )
    release_materialized(originals)


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, compressed: bool = True
) -> DataFrame:
    """Read the archives at `path` into one row per record, with schema `RECORD_SCHEMA`.

    `head` is the HTTP header of a request or response, or the text of a WARC fields block. The
    payload is the rest of the block; its size and hex SHA-1 are computed, not read from the header.
    If `payloads` is false, both are still computed but `payload` is null. Archives are single- or
    multi-member gzip files named `*.gz`, unless `compressed` is false, in which case each file is read whole.
    A malformed or truncated record fails the job with an error that names the file.
    """
    chunks = spark.read.text(path, wholetext=not compressed, lineSep=LIKELY_BOUNDARY)
    chunks = chunks.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))
    return map_batches(
        chunks, partial(_parse_archives, payloads=payloads), RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, a `response` struct, and `requests` and `metadata` arrays.

    Two records are linked if either lists the other as concurrent. Each request or metadata record is
    assigned to the response or revisit the fewest hops away, with ties broken by lowest id. An orphan
    record becomes a capture with a null `response`. Records are deduplicated by id, and those of
    other types or without an id are dropped. `records` is scanned several times, so materialize
    it first.
    """
    records = records.select(
        *(field.split()[0] for field in RECORD_SCHEMA.split(", "))
    ).dropna(subset="record_id")
    responses = records.filter("type IN ('response', 'revisit')")
    auxiliary_records = records.filter("type IN ('request', 'metadata')")

    def collect_records(record_type: str) -> Column:
        return F.array_sort(
            F.collect_list(
                F.when(F.col("type") == record_type, F.struct(records.columns))
            )
        )

    auxiliary_by_capture = (
        auxiliary_records.dropDuplicates(["record_id"])
        .join(
            _find_nearest_responses(auxiliary_records, responses), "record_id", "left"
        )
        .groupBy(F.coalesce("nearest", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return (
        responses.dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("capture_id"),
            F.struct(records.columns).alias("response"),
        )
        .join(auxiliary_by_capture, "capture_id", "full")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` struct with the `response` and `metadata` of the capture each revisit refers to.

    It is null for non-revisits and when the original is missing from `captures`. The input is scanned twice.
    """
    originals = captures.filter("response.type = 'response'").select(
        F.struct("response", "metadata").alias("original")
    )
    join_condition = F.col("response.refers_to") == F.col("original.response.record_id")
    # Join only revisits to avoid skew: all other captures have null join keys and would land in one partition.
    revisits = (
        captures.drop("original")
        .filter("response.refers_to IS NOT NULL")
        .join(originals, join_condition, "left")
    )
    non_revisits = captures.drop("original").filter("response.refers_to IS NULL")
    return revisits.unionByName(non_revisits, allowMissingColumns=True)


def metadata_field(metadata: Column, name: str) -> Column:
    """Extract the first value of a field from a capture's metadata records, or null if there is none."""
    return F.nullif(
        F.regexp_extract(
            F.array_join(metadata.head, "\n"), rf"(?im)^\Q{name}\E: *(.*)$", 1
        ),
        F.lit(""),
    )


def _find_nearest_responses(
    auxiliary_records: DataFrame, responses: DataFrame
) -> DataFrame:
    """Map each `record_id` connected to a response to the id of the `nearest` one.

    Most records link directly to their response. Only the rest are resolved by breadth-first search.
    """
    auxiliary_edges = auxiliary_records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    response_edges = responses.select(F.explode("concurrent_to"), "record_id").toDF(
        "record_id", "other"
    )
    response_ids = responses.select(F.col("record_id").alias("other"))
    direct_edges = auxiliary_edges.join(response_ids, "other", "left_semi").unionByName(
        response_edges
    )
    frontiers = [
        materialize(
            direct_edges.groupBy("record_id").agg(F.min("other").alias("nearest"))
        )
    ]
    bidirectional_expr = (
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    edges = materialize(
        auxiliary_edges.join(response_ids, "other", "left_anti").selectExpr(
            bidirectional_expr
        )
    )
    while not (edges.isEmpty() or frontiers[-1].isEmpty()):
        previous_edges = edges
        edges = materialize(edges.join(frontiers[-1], "record_id", "left_anti"))
        release_materialized(previous_edges)
        neighbors = edges.join(frontiers[-1].toDF("other", "nearest"), "other")
        frontiers.append(
            materialize(
                neighbors.groupBy("record_id").agg(F.min("nearest").alias("nearest"))
            )
        )
    release_materialized(edges)
    return union_all(frontiers)


def _record_id(role: str, page: Column) -> Column:
    """Build a name-based UUID, so task retries write the same ids and a revisit can reference its original."""
    name_hash = F.md5(
        F.concat_ws(" ", F.lit(role), "digest", page.url, page.page_id.cast("string"))
    )
    groups = (
        name_hash.substr(1, 8),
        name_hash.substr(9, 4),
        F.concat(F.lit("3"), name_hash.substr(14, 3)),
    )
    uuid = F.concat_ws(
        "-",
        *groups,
        F.concat(F.lit("8"), name_hash.substr(18, 3)),
        name_hash.substr(21, 12),
    )
    return _concat_text("<urn:uuid:", uuid, ">")


def _concat_text(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _build_record(
    record_type: str,
    record_id: Column,
    date: str,
    fields: dict[str, Column | str],
    *block: Column | str,
) -> Column:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.url"),
        **fields,
        "Content-Length": sum(F.octet_length(F.lit(part)) for part in block),
    }
    lines = (
        part for name, value in header.items() for part in (f"{name}: ", value, "\r\n")
    )
    return _concat_text("WARC/1.1\r\n", *lines, "\r\n", *block)


def _build_request(date: str) -> Column:
    host = F.regexp_extract("page.url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)", 1)
    message = _concat_text(
        "GET ",
        F.substring_index("page.url", "#", 1),
        " HTTP/1.1\r\nHost: ",
        host,
        "\r\n\r\n",
    )
    fields = {
        "WARC-Concurrent-To": F.col("capture_id"),
        "Content-Type": "application/http;msgtype=request",
    }
    return _build_record(
        "request", _record_id("request", F.col("page")), date, fields, message
    )


def _build_response_or_revisit(date: str) -> Column:
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = _concat_text(header_prefix, F.octet_length("html"), "\r\n\r\n")
    fields = {
        "WARC-Payload-Digest": _concat_text("sha1:", F.col("digest")),
        "Content-Type": "application/http;msgtype=response",
    }
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": F.col("original_id"),
    }
    revisit = _build_record(
        "revisit", F.col("capture_id"), date, {**revisit_fields, **fields}, http_header
    )
    response = _build_record(
        "response", F.col("capture_id"), date, fields, http_header, F.col("html")
    )
    return F.when(F.col("original_id") != F.col("capture_id"), revisit).otherwise(
        response
    )


def _metadata(date: str) -> Column:
    block = F.coalesce(
        _concat_text("page-id: ", F.col("page.page_id"), "\r\n"), F.lit("")
    )
    fields = {
        "WARC-Concurrent-To": F.col("capture_id"),
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        "metadata", _record_id("metadata", F.col("page")), date, fields, block
    )


def _parse_archives(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[list[tuple]]:
    """Parse archive chunks into rows. Gzip is not splittable, so a file's chunks reach one task in order."""
    chunks = (
        chunk
        for batch in batches
        for row_slice in iter_slices(batch[1])
        for chunk in zip(*map(as_bytes, batch[row_slice].columns))
    )
    rows, buffered_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for fields, block in _split_records(map(itemgetter(1), file_chunks)):
                rows.append(_record_to_row(fields, block, payloads))
                buffered_bytes += len(block) + 500
                if buffered_bytes > 4 * SLICE_SIZE:
                    yield rows
                    rows, buffered_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{file_path.decode()}: {error}") from error
    yield rows


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each record in a single archive."""
    buffer, fields, delimiter = bytearray(), None, b""
    for chunk in chunks:
        buffer += delimiter + chunk
        delimiter = LIKELY_BOUNDARY.encode()
        while True:
            if fields is None:
                while buffer.startswith(b"\r\n"):
                    del buffer[:2]
                if (header_end := buffer.find(BLANK_LINE)) < 0:
                    break
                fields = _parse_header_fields(
                    buffer[:header_end].decode(errors="replace")
                )
                del buffer[: header_end + len(BLANK_LINE)]
            if len(buffer) < (length := int(fields["content-length"])):
                break
            yield fields, bytes(buffer[:length])
            del buffer[:length]
            fields = None
    if buffer or fields:
        raise ValueError("the last record is truncated")


def _parse_header_fields(header: str) -> dict:
    """Parse a header into a dict with lowercase keys. The only repeatable field, `warc-concurrent-to`, is a list."""
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = {"warc-concurrent-to": []}
    for line in lines:
        name, _, value = line.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            fields[name].append(value.strip(" \t"))
        else:
            fields[name] = value.strip(" \t")
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError(f"malformed record header {header[:60]!r}")
    return fields


def _record_to_row(fields: dict, block: bytes, payloads: bool) -> tuple:
    head = b""
    payload = block
    content_type = fields.get("content-type", "")
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE)
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields["warc-concurrent-to"],
        fields.get("warc-refers-to"),
        head.decode(errors="replace"),
        payload if payloads else None,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        fields.get("warc-payload-digest"),
    )
