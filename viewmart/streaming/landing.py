"""Streaming ingestion of event pages into the raw zone as responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.dates import utc_day
from viewmart.operators import fetches
from viewmart.operators.keyed import look_up
from viewmart.operators.star import tracked
from viewmart.schemas import (
    EVENT_PAGES,
    FETCH_KEY,
    INT,
    LONG,
    PAGE_KEY,
    TEXT,
    TIMESTAMP,
    schema,
)
from viewmart.sources.filesystem import Folder
from viewmart.sources.parquet_table import KeyedTable, StateTable
from viewmart.sources.raw_zone import RawZone
from viewmart.streaming.batches import start
from viewmart.workspace import materialize, materialize_with_metrics

_HELD_PAGES = schema(EVENT_PAGES, records=INT, batch=LONG)
_BEGUN = "BEGUN"


def land_pages(
    requests: DataFrame,
    registry: DataFrame,
    raw: RawZone,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each fetch of a registered video to the raw zone exactly once, in the micro-batch that completes it.

    Pages may arrive out of order. Valid pages are buffered in files rather than in a per-fetch state object, so the
    size of a fetch is not limited by task memory. Once a fetch has landed, only its key is retained.
    """
    spark = requests.sparkSession
    state_folder = Folder(requests.sparkSession, state)
    page_buffer = StateTable(spark, f"{state}/pages", _HELD_PAGES)
    landed_fetches = KeyedTable(
        spark, f"{state}/landed", schema(media_id=TEXT, run_at=TIMESTAMP), FETCH_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = state_folder.counter(_BEGUN) > batch_id
        state_folder.set_counter(_BEGUN, batch_id + 1)
        valid_df = fetches.with_record_counts(tracked(batch_df, registry)).filter(
            "records IS NOT NULL"
        )
        pending_df = page_buffer.read().unionByName(
            valid_df.withColumn("batch", lit(batch_id)).select(*_HELD_PAGES.names)
        )
        pages_df = materialize(
            look_up(pending_df, landed_fetches.read(), FETCH_KEY, "left_anti")
        )

        first_response = F.min(
            struct("batch", "attempt", "request_id", "records")
        ).alias("answer")
        page_status_df, metrics = materialize_with_metrics(
            fetches.with_pagination_status(
                pages_df.groupBy(*PAGE_KEY)
                .agg(first_response)
                .select(*PAGE_KEY, "answer.*")
            ),
            days=collect_set(when(expr("complete AND passed"), utc_day("run_at"))),
        )

        def select_responses(condition: str) -> DataFrame:
            matched_df = pages_df.join(
                page_status_df.filter(condition),
                [*PAGE_KEY, "batch", "request_id"],
                "left_semi",
            )
            return matched_df.dropDuplicates(list(PAGE_KEY))

        records_df = fetches.extract_records(select_responses("complete AND passed"))
        if metrics["days"] and is_retry:
            raw.land_records(records_df, metrics["days"])
        elif metrics["days"]:
            raw.append_records(records_df)
        landed_fetches.upsert(
            page_status_df.filter("complete").select(*FETCH_KEY).distinct()
        )
        page_buffer.replace(select_responses("NOT complete"))

    return start(requests, process_batch, state, every)
