"""Test WARC reading and writing. All pages and archives, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from viewmart.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 2, 3, 4, 5, 6, tzinfo=UTC)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive(spark, output_dir, rows, file_bytes=1 << 30, **options):
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "record_id": lit(2)}
    )
    return warc.write(
        *warc.build_page_records(pages, CAPTURED_AT, **options),
        str(output_dir),
        file_bytes,
    )


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    fake_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    output_dir = tmp_path / "two wörds 5%"
    rows = [
        (5, "http://a.example/", fake_record),
        (3, "http://b.example/x y\r\nEvil: 1", fake_record),
        (None, None, fake_record),
    ]
    rows += [
        (8, "", None),
        (9, "u", ""),
        (10, "u", "solo"),
        (10, "u", "solo"),
        (10, "u", "other"),
    ]
    assert (
        sum(
            row.records
            for row in archive(spark, output_dir, rows, chunk_bytes=7).collect()
        )
        == 7
    )
    actual = (
        warc.build_record_index(warc.read(spark, str(output_dir), chunk_bytes=5))
        .drop("record_id")
        .collect()
    )
    expected = [
        (5, "http://a.example/", fake_record, 3),
        (3, "http://b.example/x%20y%0D%0AEvil:%201", fake_record, None),
        (None, "about:blank", fake_record, 3),
        (8, "about:blank", "", None),
        (9, "u", "", 8),
        (10, "u", "solo", None),
        (10, "u", "other", None),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (
            page_id,
            url,
            "revisit" if original_id else "response",
            len(html.encode()),
            sha1_base32(html.encode()),
            original_id,
            True,
        )
        for page_id, url, html, original_id in expected
    )


def test_large_payload_is_streamed_with_running_digests(spark, tmp_path):
    html = "".join(f"<p>{n} ü</p>" for n in range(200_000))
    archive(spark, tmp_path, [(1, "u", html)])
    chunks = (
        warc.read(spark, str(tmp_path), chunk_bytes=100_000)
        .orderBy("chunk_no")
        .collect()
    )
    assert (
        b"".join(row.data for row in chunks) == html.encode()
        and max(len(row.data) for row in chunks) == 100_000
    )
    assert all(
        row.payload_digest == sha1_base32(html.encode()[: row.payload_bytes])
        for row in chunks
    )
    assert [row.last for row in chunks] == [False] * (len(chunks) - 1) + [True]


def test_writes_one_standard_gzip_member_per_record(spark, tmp_path):
    rows = [(n, "u", ["tiny", "longer"][n % 2]) for n in range(40)]
    num_files = archive(
        spark, tmp_path, rows, file_bytes=1000, min_revisit_bytes=6
    ).count()
    files = list(tmp_path.glob("*.warc.gz"))
    type_counts = Counter()
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            remaining = decompressor.unused_data
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert (
                block.startswith(b"HTTP/1.1 200 OK\r\n")
                and fields["WARC-Date"] == "2024-02-03T04:05:06Z"
            )
            type_counts[fields["WARC-Type"], "WARC-Refers-To" in fields] += 1
    assert num_files == len(files) > 8 and type_counts == {
        ("response", False): 21,
        ("revisit", True): 19,
    }
    with pytest.raises(FileExistsError):
        archive(spark, tmp_path, rows)


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\n"
    record += b"Note: one\r\n two\r\nContent-Length: 4\r\n\r\nbody"
    (tmp_path / "plain.warc").write_bytes(record + b"\r\n\r\n")
    (chunk,) = warc.read(spark, str(tmp_path)).collect()
    assert (chunk.record_id, chunk.data, chunk.headers["note"]) == (
        "<a>",
        b"body",
        "one two",
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-1]))
    with pytest.raises(PythonException, match="ends inside"):
        warc.read(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert (
        archive(spark, tmp_path, []).collect()
        == warc.build_record_index(warc.read(spark, str(tmp_path))).collect()
        == []
    )
