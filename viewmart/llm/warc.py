"""Read and write WARC 1.1 web archives as DataFrames of payload chunks.

A payload can be too large for a single row, so it is always split into rows of ``record_id``, ``chunk_no`` and
``data``. The writer streams chunks into the record's gzip member, and the reader emits each chunk with a running
payload digest. Neither buffers a whole record in memory.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart.llm import files
from viewmart.llm.runtime import BATCH_BYTES, freeing_shuffles, prepare_session
from viewmart.operators.keyed import aggregate_by_key, look_up
from viewmart.sources.filesystem import Folder
from viewmart.workspace import materialize

CHUNK_BYTES = 64 << 10
CHUNKS_SCHEMA = (
    "record_id string, chunk_no long, last boolean, data binary, payload_bytes long, payload_digest string, "
    "headers map<string, string>, file string"
)

# Constants defined by the WARC standard and RFC 4648.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_RECORD_END = b"\r\n\r\n"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 16 << 20


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, 40 bits at a time."""
    groups = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(concat(*groups), _SPARK_BASE32_DIGITS, _BASE32_DIGITS)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _with_payload_and_record_id(pages: DataFrame) -> DataFrame:
    """Return each page with its payload, the payload's SHA-256 and a deterministic record id derived from the row."""
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("sha256"),
    )
    row_hash = md5(concat_ws(" ", "sha256", "url", col("page_id").cast("string")))
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return payloads.withColumn("record_id", uuid)


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Build a WARC record per page (``page_id``, ``url``, ``html``), as the headers and chunks for :func:`write`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    (nulls last) becomes a response record and the others become revisit records. A null ``html`` becomes an empty
    payload, and a null or empty ``url`` becomes ``about:blank``. Rows that match on all three columns produce a single
    record. Other columns are ignored.
    """
    payloads = _with_payload_and_record_id(pages)
    metadata = payloads.select(
        "*", sha1("payload").alias("sha1"), length("payload").cast("long").alias("size")
    )
    metadata = materialize(metadata.drop("payload").distinct())
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    originals = aggregate_by_key(
        metadata.where(col("size") >= min_revisit_bytes),
        ["sha256"],
        original="min(struct(page_id IS NULL, page_id, record_id, url))",
    )
    records = look_up(metadata, originals, "sha256", "left").withColumn(
        "revisit", expr("coalesce(original.record_id <> record_id, false)")
    )

    is_revisit = col("revisit")
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(_format_header(_VERSION, fields), http_header).cast("binary")
    headers = records.select(
        "record_id", header.alias("head"), (~is_revisit).alias("has_payload")
    )

    offsets_expr = f"sequence(1, greatest(length(payload), 1), {chunk_bytes})"
    chunks_expr = (
        f"transform({offsets_expr}, start -> substring(payload, start, {chunk_bytes}))"
    )
    return headers, payloads.selectExpr(
        "record_id", f"posexplode({chunks_expr}) AS (chunk_no, data)"
    )


def write(
    headers: DataFrame,
    chunks: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write records to ``.warc.gz`` files and return each ``file`` with its ``records`` count.

    ``headers`` has one row per record: ``record_id``, ``head`` (all bytes before the payload) and ``has_payload``.
    ``chunks`` has at least one row per record: ``record_id``, ``chunk_no`` (zero-based) and ``data``. Duplicate chunks
    are written once. ``folder`` must not already contain data.

    Each record is a gzip member compressed at ``level``, and files roll over once they reach ``file_bytes``. Records
    are partitioned by id, so a retried task rewrites the same files.
    """
    target = Folder(prepare_session(headers.sparkSession), folder)
    if target.has_data():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    root = target.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        records = (record for _, record in groupby(rows, itemgetter(0)))
        for file_no, first_record in enumerate(records):
            file = f"{root}/part-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
            record_count = 0
            with files.create(file) as output:
                for record in chain([first_record], records):
                    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                    for _, chunk_rows in groupby(record, itemgetter(1)):
                        output.write(compressor.compress(next(chunk_rows)[2]))
                    output.write(compressor.compress(_RECORD_END) + compressor.flush())
                    record_count += 1
                    if output.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file], "records": [record_count]})

    sorted_chunks = (
        chunks.repartition("record_id")
        .join(headers.hint("merge"), "record_id")
        .where("has_payload OR chunk_no = 0")
        .sortWithinPartitions("record_id", "chunk_no")
        .selectExpr(
            "record_id",
            "chunk_no",
            "if(chunk_no = 0, head, X'') || if(has_payload, data, X'') AS data",
        )
    )
    with freeing_shuffles(headers.sparkSession):
        return materialize(
            sorted_chunks.mapInArrow(write_files, "file string, records long")
        )


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _skip_http_header(stream: io.BufferedReader, remaining: int) -> int:
    """Skip the HTTP header in a block with ``remaining`` unread bytes, and return the number of bytes after it."""
    while line := stream.readline(min(remaining, _MAX_LINE_BYTES)):
        remaining -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return remaining


def _read_chunks(file: str, chunk_bytes: int) -> Iterator[tuple]:
    with io.BufferedReader(files.open_stream(file), CHUNK_BYTES) as stream:
        while line := stream.readline(_MAX_LINE_BYTES):
            if not line.strip():
                continue
            fields = _read_header_fields(stream)
            if (
                not line.startswith(b"WARC/")
                or not fields.get("content-length", "").isdigit()
            ):
                raise ValueError(f"{file} holds something that is not a WARC record")
            record_id, remaining = fields.get("warc-record-id"), int(
                fields["content-length"]
            )
            if fields.get("content-type", "").startswith("application/http"):
                remaining = _skip_http_header(stream, remaining)
            hasher, bytes_read = hashlib.sha1(usedforsecurity=False), 0
            for chunk_no in count():
                data = stream.read(min(remaining, chunk_bytes))
                if remaining and not data:
                    raise ValueError(f"{file} ends inside the record {record_id}")
                hasher.update(data)
                bytes_read, remaining = bytes_read + len(data), remaining - len(data)
                digest = base64.b32encode(hasher.digest()).decode()
                yield record_id, chunk_no, not remaining, data, bytes_read, digest, (
                    None if remaining else fields
                ), file
                if not remaining:
                    break


def read(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream each ``.warc`` and ``.warc.gz`` file in a folder into a DataFrame of chunks (``CHUNKS_SCHEMA``).

    ``data`` is a slice of the payload, excluding any HTTP header. ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) are cumulative up to the end of the chunk. Every record has a ``last`` chunk, possibly empty, which holds
    the ``headers`` with lowercase keys. A truncated or non-WARC file raises an error.
    """
    schema = StructType.fromDDL(CHUNKS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            for row in _read_chunks(file, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row[3]) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    listing = (
        prepare_session(spark)
        .read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}")
    )
    return listing.selectExpr("_metadata.file_path AS file").mapInArrow(
        read_files, schema
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Index the output of :func:`read` with one row per record, resolving each revisit to its original record.

    Returns ``record_id``, ``page_id``, ``url``, ``record_type``, the ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``refers_to`` (the original's page id), and ``intact`` (whether the computed digest matches the
    declared one). The last four are null for a revisit whose original is missing.
    """
    records = materialize(
        chunks.where("last").selectExpr(
            "record_id",
            "try_cast(headers['warc-page-id'] AS long) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "headers['warc-payload-digest'] AS declared",
            "if(headers['warc-type'] = 'revisit', headers['warc-refers-to'], record_id) AS holder",
            "payload_bytes",
            "payload_digest",
        )
    )
    payloads = aggregate_by_key(
        records.where("record_id = holder"),
        ["holder"],
        held="min(struct(payload_bytes, payload_digest, page_id))",
    )
    return look_up(records, payloads, "holder", "left").selectExpr(
        "record_id",
        "page_id",
        "url",
        "record_type",
        "held.payload_bytes",
        "held.payload_digest",
        "if(record_type = 'revisit', held.page_id, NULL) AS refers_to",
        "declared = 'sha1:' || held.payload_digest AS intact",
    )
