"""Helpers for measuring shuffle and file sizes, and for generating enough synthetic data to measure."""

import gzip
from pathlib import Path

from viewmart.workspace import materialize

NUM_VIEWS = 12_000


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the total size in bytes of the shuffle files it leaves on disk."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    action()
    return sum(map(get_file_size, list_shuffle_files() - existing_files))


def read_text_and_compression_ratio(folder) -> tuple[str, float]:
    """Return the text of all part files in a raw zone folder and the ratio of on-disk to uncompressed size."""
    file_contents = {
        path: path.read_bytes() for path in Path(folder.path).rglob("part-*")
    }
    uncompressed = b"".join(
        gzip.decompress(content) if path.suffix == ".gz" else content
        for path, content in file_contents.items()
    )
    return uncompressed.decode(), sum(map(len, file_contents.values())) / len(
        uncompressed
    )


def history(spark):
    """Return a materialized DataFrame of events on March 16 and 17, each with a unique visitor."""
    events = spark.range(0, NUM_VIEWS, 1, 2).selectExpr(
        "'m' || (id % 3 + 1) AS media_id",
        f"date_add(DATE '2026-03-16', int(2 * id / {NUM_VIEWS})) AS ingest_date",
        "left(md5(string(id)), 16) AS visitor_key",
        "'192.0.2.' || id % 200 AS ip",
        "'US' AS country",
        "ingest_date || 'T08:00:00Z' AS received_at",
        "id % 100 / 100 AS percent_viewed",
        "'kept' AS extra",
    )
    return materialize(events)
