"""The raw zone: all data received from the video service, stored as JSON Lines.

Layout::

    <root>/events/load=<id>/ingest_date=<day>/media_bucket=<n>/part-*
    <root>/snapshots/load=<id>/ingest_date=<day>/media_bucket=<n>/part-*

Data is partitioned by ingest date and media bucket: a video always hashes to the same bucket, and each file is
sorted by video. Partitioning by individual video would create millions of small files.
All but the smallest loads are gzip-compressed; readers accept both compressed and uncompressed files.

Each write creates a new load directory, and files are immutable. As a result, a crash cannot corrupt existing data,
the zone can be read as a stream, and copies can be incremental.

Loads are rewritten by adding a new load that marks the old ones as superseded, so readers skip them. A superseded
load is deleted if this process wrote it. Older ones are only reported: deleting them is up to the zone's owner.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    expr,
    from_json,
    isnull,
    lit,
    pmod,
    regexp_extract,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewmart.functions.json_text import (
    STRICT_JSON_OPTIONS,
    parse_object_fields,
    object_keys,
)
from viewmart.operators.keyed import max_row_per_key, look_up, union_by_name
from viewmart.operators.screening import KeyBloomFilter
from viewmart.schemas import (
    DATE,
    DELIVERY_KEY,
    EVENT_RECORD,
    FETCH_KEY,
    INT,
    MEDIA_ATTRIBUTES,
    RECORD_KEY,
    SNAPSHOTS,
    TEXT,
    TIMESTAMP,
    schema,
)
from viewmart.session import run_concurrently
from viewmart.sources.filesystem import Folder
from viewmart.sources.layout import estimate_size_bytes, rebalance_for_write
from viewmart.sources.parquet_table import empty_dataframe
from viewmart.workspace import materialize, temporary_steps

DEFAULT_MEDIA_BUCKETS = 4

# By default, Spark reads timestamps with microsecond precision but writes only milliseconds.
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_PARTITIONS = ("ingest_date", "media_bucket")
_FOLDERS = schema(load=TEXT, ingest_date=DATE, media_bucket=INT)
_ORIGIN = schema(media_id=TEXT, run_at=TIMESTAMP)
_PLACE = schema(_ORIGIN, page_no=INT, record_no=INT, origin=TEXT)
_EVENT_LINES = schema(schema(_PLACE, record=EVENT_RECORD), _FOLDERS)
_WHOLE_LINES = schema(schema(_PLACE, record=TEXT), _FOLDERS)
_SNAPSHOT_LINES = schema(_ORIGIN, MEDIA_ATTRIBUTES, _FOLDERS)
_TEXT_LINES = schema(schema(value=TEXT), _FOLDERS)
_MOVED = ("media_id", *_TEXT_LINES.names)
_COPIED = "_COPIED"
_SUPERSEDES = "_SUPERSEDES_"
_BUCKETS = "BUCKETS"
_PARALLEL_COPIES = 8
_PLAIN_BYTES = 64 << 10

_own_loads: set[str] = set()


class _Load(Folder):
    """The directory of a single load."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/load={name}")

    def claim(self) -> "_Load":
        """Register the load as owned by this process."""
        _own_loads.add(self.path)
        return self

    def superseding(self) -> list[str]:
        return [
            path.rpartition(_SUPERSEDES)[2] for path in self.glob(f"{_SUPERSEDES}*")
        ]

    def remove_if_own(self) -> bool:
        return self.path in _own_loads and self._files.delete(self._hadoop_path, True)


class RawZone:
    """Event records and metadata snapshots under ``root``. The first write fixes the number of ``media_buckets``."""

    def __init__(
        self, spark: SparkSession, root: str, media_buckets: int | None = None
    ):
        self.spark = spark
        self._root = Folder(spark, root)
        self._wanted_buckets = media_buckets
        self.event_folder = Folder(spark, f"{root}/events")
        self.snapshot_folder = Folder(spark, f"{root}/snapshots")

    @property
    def media_buckets(self) -> int:
        stored_buckets = self._root.counter(_BUCKETS)
        if stored_buckets and self._wanted_buckets not in (None, stored_buckets):
            raise ValueError(
                f"{self._root.path} has {stored_buckets} media buckets, not {self._wanted_buckets}"
            )
        return stored_buckets or self._wanted_buckets or DEFAULT_MEDIA_BUCKETS

    def land_records(self, records: DataFrame, days: Sequence[date]) -> None:
        """Append fetched records in full, skipping those already stored. ``days`` are their ingest dates.

        Records are keyed by their position in the fetch, so landing is idempotent and can be retried after any
        failure, even one that left a partial load.
        """
        self.append_records(
            records.join(self.events(days), list(RECORD_KEY), "left_anti")
        )

    def import_records(self, records: DataFrame, days: Sequence[date]) -> None:
        """Like :meth:`land_records`, but for archive records keyed by video, ingest date and ``origin``."""
        existing_df = self._read(self.event_folder, _EVENT_LINES, days)
        self.append_records(
            records.join(existing_df, [*DELIVERY_KEY, "origin"], "left_anti")
        )

    def append_records(self, records: DataFrame) -> None:
        """Append records without checking for duplicates. ``record`` must hold single-line JSON text."""
        key_columns = [
            name for name in (*RECORD_KEY, "origin") if name in records.columns
        ]
        envelope, quoted = (
            to_json(struct(*names), _EXACT_TIMES)
            for names in (key_columns, [*key_columns, "record"])
        )
        # Embed JSON objects verbatim. Any other value a page may contain is stored as a string.
        nested = expr(
            """left(envelope, length(envelope) - 1) || ',"record":' || record || '}'"""
        )
        json_line = when(expr("record LIKE '{%}'"), nested).otherwise(quoted)
        self._append(
            self.event_folder, records.withColumn("envelope", envelope), json_line
        )

    def append_events(self, events: DataFrame, load_per_day: bool = False) -> None:
        """Append tabular events. All columns except ``media_id`` and ``ingest_date`` form the record."""
        record = struct(*(name for name in events.columns if name not in DELIVERY_KEY))
        json_line = to_json(struct("media_id", record.alias("record")), _EXACT_TIMES)
        self._append(self.event_folder, events, json_line, load_per_day, stored=True)

    def events(
        self, days: Sequence[date] | None = None, media_id: str | None = None
    ) -> DataFrame:
        """Read events with the fields used by the star schema, optionally filtered by ingest date or video.

        ``run_at``, ``page_no`` and ``record_no`` are null for events that did not come from a fetch.
        """
        return _select_event_columns(
            self._read(self.event_folder, _EVENT_LINES, days, media_id)
        )

    def records(
        self, days: Sequence[date] | None = None, media_id: str | None = None
    ) -> DataFrame:
        """Read events with their full JSON payload in ``record``, for reprocessing."""
        return self._read(self.event_folder, _WHOLE_LINES, days, media_id).select(
            *RECORD_KEY, "ingest_date", "record"
        )

    def event_stream(self, max_batch_bytes: int = 256 << 30) -> DataFrame:
        """Return :meth:`events` as a file stream. A backlog is read in micro-batches of ``max_batch_bytes``."""
        return _select_event_columns(
            self._stream(self.event_folder, _EVENT_LINES, max_batch_bytes)
        )

    def snapshot_stream(self, max_batch_bytes: int = 256 << 30) -> DataFrame:
        """Stream the media ID and ingest date of each landed snapshot."""
        return self._stream(
            self.snapshot_folder, _SNAPSHOT_LINES, max_batch_bytes
        ).select(*DELIVERY_KEY)

    def land_snapshots(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Append snapshots, skipping runs that are already stored. ``days`` are their ingest dates.

        A load that contains an earlier snapshot for the same video and date is rewritten without it.
        """
        existing_df = self._read(self.snapshot_folder, _SNAPSHOT_LINES, days)
        self.append_snapshots(snapshots.join(existing_df, list(FETCH_KEY), "left_anti"))
        if not existing_df.inputFiles():
            return
        version_key = [*DELIVERY_KEY, "run_at", "load"]
        versions_df = self._read(self.snapshot_folder, _SNAPSHOT_LINES, days).select(
            *version_key
        )
        stale_df = versions_df.subtract(
            max_row_per_key(versions_df, DELIVERY_KEY, ["run_at", "load"])
        )
        affected_loads = [
            row.load for row in stale_df.select("load").distinct().collect()
        ]
        self._drop_lines(
            self.snapshot_folder, _ORIGIN, affected_loads, stale_df, version_key
        )

    def append_snapshots(
        self, snapshots: DataFrame, load_per_day: bool = False
    ) -> None:
        """Append snapshots. Fetched snapshots of the same date take precedence over those without ``run_at``."""
        fields = struct(*(name for name in snapshots.columns if name != "ingest_date"))
        json_line = to_json(fields, _EXACT_TIMES | {"ignoreNullFields": "false"})
        self._append(
            self.snapshot_folder, snapshots, json_line, load_per_day, stored=True
        )

    def snapshots(
        self, days: Sequence[date] | None = None, media_id: str | None = None
    ) -> DataFrame:
        """Return the latest snapshot per video and ingest date, including its ``run_at``."""
        lines_df = self._read(self.snapshot_folder, _SNAPSHOT_LINES, days, media_id)
        return max_row_per_key(lines_df, DELIVERY_KEY, ["run_at", "load"]).select(
            *SNAPSHOTS.names, "run_at"
        )

    def scan_snapshots(self) -> DataFrame:
        """Read all snapshot lines. Any that is not a valid JSON object is flagged ``corrupt`` and has only its date."""
        lines_df = self._lines(
            self.snapshot_folder, _current_loads(self.snapshot_folder)
        )
        flagged_df = lines_df.withColumn("corrupt", object_keys("value").isNull())
        fields = when(
            ~col("corrupt"),
            parse_object_fields("value", schema(_ORIGIN, MEDIA_ATTRIBUTES)),
        )
        parsed_df = flagged_df.withColumn("fields", fields).select(
            "fields.*", "ingest_date", "corrupt"
        )
        return parsed_df.select(*SNAPSHOTS.names, "corrupt")

    def inventory(self) -> DataFrame:
        """Return each stored line's media ID, ingest date, ``load`` and ``is_event`` flag (false for snapshots)."""
        line_schema = schema(schema(media_id=TEXT), _FOLDERS)
        return union_by_name(
            self._read(folder, line_schema, None).withColumn(
                "is_event", lit(folder is self.event_folder)
            )
            for folder in self._folders()
        ).drop("media_bucket")

    def fold(self, before: date) -> int:
        """Compact loads dated earlier than ``before`` into one per week and return the number of new loads.

        Lines are preserved verbatim. A load that spans several weeks is considered compact and is skipped.
        """

        def compact_folder(folder: Folder) -> int:
            days_by_load = defaultdict(set)
            loads_by_week = defaultdict(list)
            for path in _list_day_partitions(folder, ["*"]):
                days_by_load[_parse_load_name(path)].add(
                    date.fromisoformat(path.rpartition("=")[2])
                )
            for load, load_days in days_by_load.items():
                week_starts = {day - timedelta(days=day.weekday()) for day in load_days}
                if len(week_starts) == 1 and max(load_days) < before:
                    loads_by_week[week_starts.pop()].append(load)
            load_groups = [loads for loads in loads_by_week.values() if len(loads) > 1]
            self._supersede(folder, load_groups, schema(media_id=TEXT), lambda df: df)
            return len(load_groups)

        return sum(
            run_concurrently(
                self.spark,
                *(partial(compact_folder, folder) for folder in self._folders()),
            )
        )

    def erase(self, visitors: DataFrame) -> None:
        """Remove the events of the given ``visitor_key`` values by superseding the loads that contain them."""
        keys_df = (
            visitors.select("visitor_key").dropna().select(struct("*").alias("record"))
        )
        fields = schema(media_id=TEXT, record=schema(visitor_key=TEXT))
        self._drop_lines(
            self.event_folder,
            fields,
            _current_loads(self.event_folder),
            keys_df,
            ["record"],
        )

    def clear_superseded(self) -> list[str]:
        """Delete the superseded loads that this process wrote. Returns the others, which may be deleted too."""
        superseded = [
            _Load(folder, name)
            for folder in self._folders()
            for name in _superseded_loads(folder) & set(_list_loads(folder))
        ]
        return sorted(load.path for load in superseded if not load.remove_if_own())

    def copy_to(self, target: "RawZone") -> int:
        """Copy the loads missing from ``target``, verbatim and without a shuffle. Return the number copied."""
        RawZone(self.spark, target._root.path, self.media_buckets)._fix_buckets()

        def copy_load(source: Folder, name: str, target_load: _Load) -> None:
            if _Load(source, name).has_data():
                lines_df = self._lines(source, [name]).drop("load")
                _writer(lines_df, *_PARTITIONS).mode("overwrite").text(target_load.path)
            for marker in [
                *(
                    _SUPERSEDES + old_name
                    for old_name in _Load(source, name).superseding()
                ),
                _COPIED,
            ]:
                target_load.mark(marker)

        pending_copies = [
            partial(copy_load, source, name, target_load)
            for source, folder in zip(self._folders(), target._folders(), strict=True)
            for name in _current_loads(source)
            if not (target_load := _Load(folder, name)).is_marked(_COPIED)
        ]
        for offset in range(0, len(pending_copies), _PARALLEL_COPIES):
            run_concurrently(
                self.spark, *pending_copies[offset : offset + _PARALLEL_COPIES]
            )
        return len(pending_copies)

    def _folders(self) -> tuple[Folder, Folder]:
        return self.event_folder, self.snapshot_folder

    def _fix_buckets(self) -> None:
        self._root.set_counter(_BUCKETS, self.media_buckets)

    def _bucket(self, media_id: Column) -> Column:
        return pmod(xxhash64(media_id), lit(self.media_buckets)).cast("int")

    def _append(
        self,
        folder: Folder,
        rows: DataFrame,
        json_line: Column,
        load_per_day: bool = False,
        stored: bool = False,
    ) -> None:
        self._fix_buckets()
        # Load names sort by creation time.
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        lines_df = rows.select(
            *DELIVERY_KEY,
            self._bucket(col("media_id")).alias("media_bucket"),
            json_line.alias("value"),
        )
        if load_per_day:
            _write_loads(
                folder,
                lines_df.withColumn("load", concat(lit(f"{name}-"), "ingest_date")),
                {},
            )
        else:
            _sorted_writer(lines_df, stored=stored).text(
                _Load(folder, name).claim().path
            )

    def _drop_lines(
        self,
        folder: Folder,
        fields: StructType,
        loads: Sequence[str],
        delete_keys_df: DataFrame,
        key: Sequence[str],
    ) -> None:
        """Delete lines whose ``key`` is in ``delete_keys_df``, rewriting only the affected ``loads``.

        Only Bloom filter matches are joined, so the other lines keep their partitioning however large
        ``delete_keys_df`` is.
        """
        if loads:
            with temporary_steps():
                bloom_filter = KeyBloomFilter(delete_keys_df.select(*key))
                candidates_df = bloom_filter.suspects(
                    self._parsed_lines(folder, loads, fields), key
                )
                joined_df = look_up(
                    candidates_df,
                    delete_keys_df.select(*key, lit(True).alias("unwanted")),
                    key,
                    "left",
                )
                # For deleted lines, only the load name is written to the scratch files.
                retained_line = when(isnull("unwanted"), struct(*_MOVED))
                redacted_df = materialize(
                    joined_df.select("load", retained_line.alias("line"))
                )
                load_groups = [
                    [row.load]
                    for row in redacted_df.filter("line IS NULL")
                    .select("load")
                    .distinct()
                    .collect()
                ]
                false_positives_df = rebalance_for_write(
                    redacted_df.filter("line IS NOT NULL").select("line.*"),
                    *_FOLDERS.names,
                )
                self._supersede(
                    folder,
                    load_groups,
                    fields,
                    lambda df: union_by_name(
                        [bloom_filter.cleared(df, key), false_positives_df]
                    ),
                )
        self.clear_superseded()

    def _supersede(
        self,
        folder: Folder,
        load_groups: Sequence[list[str]],
        fields: StructType,
        filter_lines: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write one replacement load per group, applying ``filter_lines`` to its lines with ``fields`` parsed."""
        if not load_groups:
            return
        # A replacement reuses the timestamp of the newest load in its group to preserve sort order.
        replacements = {
            f"{max(loads).partition('-')[0]}-{uuid.uuid4().hex[:8]}": loads
            for loads in load_groups
        }
        renames = chain.from_iterable(
            (old, new) for new, loads in replacements.items() for old in loads
        )
        retained_df = filter_lines(
            self._parsed_lines(folder, list(chain.from_iterable(load_groups)), fields)
        )
        renamed_df = retained_df.withColumn(
            "load", create_map(*map(lit, renames))[col("load")]
        )
        _write_loads(folder, renamed_df.select(*_MOVED), replacements)

    def _parsed_lines(
        self, folder: Folder, loads: Sequence[str], fields: StructType
    ) -> DataFrame:
        lines_df = self._lines(folder, loads).withColumn(
            "fields", from_json("value", fields, STRICT_JSON_OPTIONS)
        )
        return lines_df.select(*_TEXT_LINES.names, "fields.*")

    def _lines(self, folder: Folder, loads: Sequence[str]) -> DataFrame:
        paths = [
            load.path for name in loads if (load := _Load(folder, name)).has_data()
        ]
        if not paths:
            return empty_dataframe(self.spark, _TEXT_LINES)
        return (
            self.spark.read.schema(_TEXT_LINES)
            .option("basePath", folder.path)
            .text(paths)
        )

    def _stream(
        self, folder: Folder, line_schema: StructType, max_batch_bytes: int
    ) -> DataFrame:
        folder.create()
        reader = self.spark.readStream.schema(line_schema).options(
            maxBytesPerTrigger=max_batch_bytes, **STRICT_JSON_OPTIONS
        )
        # Parse the date from the file path: a stream started on an empty directory would not discover partitions.
        ingest_date = regexp_extract(
            "_metadata.file_path", r"/ingest_date=([^/]+)/[^/]+/[^/]+\z", 1
        ).try_cast("date")
        return reader.json(folder.path, recursiveFileLookup=True).withColumn(
            "ingest_date", ingest_date
        )

    def _read(
        self,
        folder: Folder,
        line_schema: StructType,
        days: Sequence[date] | None,
        media_id: str | None = None,
    ) -> DataFrame:
        if days is None:
            paths = [_Load(folder, name).path for name in _current_loads(folder)]
        else:
            paths = _list_day_partitions(folder, days)
        if not paths:
            return empty_dataframe(self.spark, line_schema)
        df = (
            self.spark.read.schema(line_schema)
            .options(basePath=folder.path, **STRICT_JSON_OPTIONS)
            .json(paths)
        )
        if media_id is None:
            return df
        return df.filter(
            (col("media_bucket") == self._bucket(lit(media_id)))
            & (col("media_id") == media_id)
        )


def _select_event_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(*RECORD_KEY, "ingest_date", "record.*")


def _list_loads(folder: Folder) -> list[str]:
    return [name.removeprefix("load=") for name in folder.children()]


def _superseded_loads(folder: Folder) -> set[str]:
    return set(_Load(folder, "*").superseding())


def _current_loads(folder: Folder) -> list[str]:
    return sorted(set(_list_loads(folder)) - _superseded_loads(folder))


def _parse_load_name(partition_path: str) -> str:
    return partition_path.split("/")[-2].removeprefix("load=")


def _list_day_partitions(folder: Folder, days: Sequence[date | str]) -> list[str]:
    superseded = _superseded_loads(folder)
    return [
        path
        for day in days
        for path in folder.glob(f"load=*/ingest_date={day}")
        if _parse_load_name(path) not in superseded
    ]


def _writer(lines_df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    compression = "gzip" if estimate_size_bytes(lines_df) > _PLAIN_BYTES else "none"
    return lines_df.write.partitionBy(*partition_columns).option(
        "compression", compression
    )


def _sorted_writer(
    lines_df: DataFrame, *outer_partition_columns: str, stored: bool
) -> DataFrameWriter:
    partition_columns = [*outer_partition_columns, *_PARTITIONS]
    sorted_df = rebalance_for_write(
        lines_df, *partition_columns, stored=stored
    ).sortWithinPartitions(*partition_columns, "media_id")
    return _writer(sorted_df.drop("media_id"), *partition_columns)


def _write_loads(
    folder: Folder, lines_df: DataFrame, replacements: Mapping[str, Sequence[str]]
) -> None:
    """Write one new load per ``load`` value in a single job. Each is staged with its markers, then moved into place."""
    staging = Folder(folder.spark, f"{folder.path}.new")
    writer = (
        _sorted_writer(lines_df, "load", stored=True)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.text(staging.path)
    for name in {*_list_loads(staging), *replacements}:
        staged_load = _Load(staging, name)
        for old_name in replacements.get(name, ()):
            for ancestor in (old_name, *_Load(folder, old_name).superseding()):
                staged_load.mark(_SUPERSEDES + ancestor)
        staged_load.move_to(_Load(folder, name).claim())
