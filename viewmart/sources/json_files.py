"""Readers and writers for archives with one JSON document per file, partitioned by video and ingest date.

Layout::

    <root>/<media_id>/date=<day>/events*.json              an array of event records
    <root>/metadata/<media_id>/date=<day>/metadata.json    one snapshot object

Simple collectors store API responses in this layout. The readers load an archive into Spark, to be queried in
place or appended to a raw zone; the writers export one for tools that expect this layout.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_url_decode,
    url_encode,
    when,
)

from viewmart.functions.barrier import pushdown_barrier
from viewmart.functions.dates import utc_day
from viewmart.functions.json_text import (
    array_elements,
    parse_object_fields,
    object_keys,
)
from viewmart.operators.fetches import HTTP_OK, with_event_fields
from viewmart.schemas import (
    DELIVERY,
    DELIVERY_KEY,
    DIM_MEDIA,
    EVENT_RECORD,
    MEDIA_ATTRIBUTES,
    TEXT,
    schema,
)
from viewmart.sources.filesystem import Folder
from viewmart.sources.parquet_table import empty_dataframe

_SNAPSHOT_FOLDER = "metadata"
_SNAPSHOT_FILE = "metadata.json"
_EVENT_FILE_GLOB = "events*.json"
_EMPTY_ID_PLACEHOLDER = "%"
_PARTITION_PATH_PATTERN = r"/([^/]+)/date=([^/]+)/[^/]+\z"


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per event, taking ``media_id`` and ``ingest_date`` from the file path rather than the payload.

    ``record`` holds the event's full JSON text, and ``origin`` its file name and array index. A file that is not
    a valid JSON array produces a single row with ``corrupt`` set to true and a null ``record``.
    """
    files_df = _read_documents(spark, root, _EVENT_FILE_GLOB)
    parsed_df = files_df.select(
        *DELIVERY_KEY, "name", pushdown_barrier(array_elements("body")).alias("records")
    )
    placeholder = array(lit(None).cast("string"))
    records_df = parsed_df.select(
        *DELIVERY_KEY,
        "name",
        isnull("records").alias("corrupt"),
        coalesce("records", placeholder).alias("records"),
    ).select(
        *DELIVERY_KEY, "name", "corrupt", posexplode("records").alias("place", "record")
    )
    origin = concat_ws("#", "name", "place").alias("origin")
    return with_event_fields(records_df).select(
        *DELIVERY_KEY, *EVENT_RECORD.names, "corrupt", "record", origin
    )


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one snapshot per file. Anything but a valid JSON object is flagged ``corrupt`` and has null attributes."""
    files_df = _read_documents(spark, f"{root}/{_SNAPSHOT_FOLDER}", _SNAPSHOT_FILE)
    flagged_df = files_df.withColumn(
        "corrupt", pushdown_barrier(object_keys("body").isNull())
    )
    parsed_df = flagged_df.withColumn(
        "body", when(~col("corrupt"), parse_object_fields("body", MEDIA_ATTRIBUTES))
    )
    return parsed_df.select(*DELIVERY_KEY, "body.*", "corrupt")


def write_event_files(requests_df: DataFrame, root: str) -> int:
    """Write each HTTP 200 response body byte for byte, skipping empty pages, and return the file count."""
    pages_df = requests_df.filter((col("status") == HTTP_OK) & (col("body") != "[]"))
    file_name = concat(lit("events-"), "request_id", lit(".json"))
    return _write_documents(
        pages_df.withColumn("ingest_date", utc_day("run_at")),
        root,
        file_name,
        col("body"),
    )


def write_snapshot_files(snapshots_df: DataFrame, root: str) -> int:
    """Write snapshots as indented JSON and return the file count. Overwrites files for the same video and date."""
    body = to_json(
        struct(*DIM_MEDIA.names), {"pretty": "true", "ignoreNullFields": "false"}
    )
    return _write_documents(
        snapshots_df, f"{root}/{_SNAPSHOT_FOLDER}", lit(_SNAPSHOT_FILE), body
    )


def _read_documents(spark: SparkSession, root: str, file_glob: str) -> DataFrame:
    """Read each matching file as one row of ``media_id``, ``ingest_date``, ``name`` and ``body`` (its full text)."""
    if not Folder(spark, root).exists():
        return empty_dataframe(spark, schema(DELIVERY, name=TEXT, body=TEXT))
    files_df = spark.read.text(
        str(root), wholetext=True, pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    # Decode twice: the path is a URI, and the directory name within it is itself URL-encoded.
    dir_name = _decode_path_segment(regexp_extract(path, _PARTITION_PATH_PATTERN, 1))
    media_id = coalesce(_decode_path_segment(dir_name), dir_name)
    return files_df.select(
        when(dir_name == _EMPTY_ID_PLACEHOLDER, "")
        .otherwise(media_id)
        .alias("media_id"),
        regexp_extract(path, _PARTITION_PATH_PATTERN, 2)
        .try_cast("date")
        .alias("ingest_date"),
        col("_metadata.file_name").alias("name"),
        col("value").alias("body"),
    )


def _decode_path_segment(segment: Column) -> Column:
    return try_url_decode(replace(segment, lit("+"), lit("%2B")))


def _encode_path_segment(id_col: str) -> Column:
    """URL-encode an ID as a directory name, escaping a leading dot or underscore so readers do not skip it."""
    encoded = replace(url_encode(id_col), lit("+"), lit("%20"))
    for pattern, replacement in {
        r"\A\.": "%2E",
        r"\A_": "%5F",
        r"\A\z": _EMPTY_ID_PLACEHOLDER,
    }.items():
        encoded = regexp_replace(encoded, pattern, replacement)
    return encoded


def _write_documents(df: DataFrame, root: str, file_name: Column, body: Column) -> int:
    """Write one file per row from the executors. Spark's writers cannot set file names or omit line terminators."""
    root_uri = Folder(df.sparkSession, root).uri()

    def write_batches(batches: Iterator) -> Iterator:
        import pyarrow
        from pyarrow.fs import FileSystem

        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for document in batch.to_pylist():
                output_dir = f"{base_path}/{document['folder']}"
                # Write to a hidden temp file, then rename, so failed or duplicate tasks never expose partial files.
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                fs.create_dir(output_dir)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(document["content"])
                fs.move(temp_path, f"{output_dir}/{document['name']}")
            yield pyarrow.record_batch({"files": [batch.num_rows]})

    # Spark's readers skip zero-byte files, so write an empty body as a space to have it still reported as corrupt.
    content = when(body == "", " ").otherwise(body).cast("binary")
    partition_dir = concat(
        _encode_path_segment("media_id"), lit("/date="), "ingest_date"
    )
    documents_df = df.select(
        partition_dir.alias("folder"), file_name.alias("name"), content.alias("content")
    )
    return (
        documents_df.mapInArrow(write_batches, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
