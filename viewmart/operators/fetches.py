"""Extract the event records that are ready for ingestion from a log of paginated requests.

A *fetch* is all requests for one video in one run. A request is *successful* if it has status 200 and its body is a
valid JSON array. Each page uses its first successful attempt. The API ends pagination with an empty page, so a fetch
is *complete* if every page up to the first empty one succeeded. A short page does not signal the end of pagination.

Response bodies are never grouped: completeness is computed from one narrow row per page, using only aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr, posexplode, when

from viewmart.functions.barrier import pushdown_barrier
from viewmart.functions.dates import utc_day
from viewmart.functions.json_text import array_elements, parse_object_fields
from viewmart.operators.keyed import aggregate_by_key, look_up
from viewmart.schemas import EVENT_RECORD, FETCH_KEY, PAGE_KEY

HTTP_OK = 200
HTTP_RATE_LIMITED = 429

# The client waits a fixed time after a rate limit. For other failures, it cycles through the backoff delays by attempt.
RATE_LIMIT_WAIT_SECONDS = 60
RETRY_BACKOFF_SECONDS = (1, 2, 4)

_REQUEST_METRICS = ("requests", "rate_limited", "other_failures", "wait_seconds")


def _parse_body_records() -> Column:
    """Parse the response body into an array of records, or null if the request failed."""
    return when(expr(f"status = {HTTP_OK}"), array_elements("body"))


def with_record_counts(requests: DataFrame) -> DataFrame:
    """Add each request's record count as ``records``, or null if the request failed."""
    return requests.withColumn(
        "records", pushdown_barrier(array_size(_parse_body_records()))
    )


def summarize_pages(requests: DataFrame) -> DataFrame:
    """Return request metrics per page, with the ``request_id`` and ``records`` of its first success, if any."""
    is_rate_limited = f"(status <=> {HTTP_RATE_LIMITED})"
    backoff = f"array({', '.join(map(str, RETRY_BACKOFF_SECONDS))})[pmod(attempt - 1, {len(RETRY_BACKOFF_SECONDS)})]"
    pages = aggregate_by_key(
        with_record_counts(requests),
        PAGE_KEY,
        requests="count(*)",
        rate_limited=f"count_if({is_rate_limited})",
        other_failures=f"count_if(records IS NULL AND NOT {is_rate_limited})",
        wait_seconds=f"sum(CASE WHEN {is_rate_limited} THEN {RATE_LIMIT_WAIT_SECONDS} WHEN records IS NULL THEN {backoff} ELSE 0 END)",
        answer="min(struct(attempt, request_id, records)) FILTER (WHERE records IS NOT NULL)",
    )
    return pages.selectExpr(
        *PAGE_KEY, *_REQUEST_METRICS, "answer.request_id", "answer.records"
    )


def find_stop_pages(pages: DataFrame) -> DataFrame:
    """Find where pagination stops in each fetch (``stop_page``) and whether that page is empty (``complete``).

    ``pages`` has one row per page with its record count in ``records``. Page 1 is always expected, as is the page
    after each non-empty one. Pagination stops at the lowest expected page that is empty, failed or missing.
    """
    current_page = "page_no, records"
    first_page = "1, NULL"
    next_page = "if(records > 0, try_add(page_no, 1), NULL), NULL"
    candidates = pages.selectExpr(
        *FETCH_KEY,
        f"stack(3, {current_page}, {first_page}, {next_page}) AS (page_no, records)",
    )
    page_sizes = aggregate_by_key(
        candidates.filter("page_no >= 1"), PAGE_KEY, records="max(records)"
    )
    stop_pages = page_sizes.filter("records IS NULL OR records = 0")
    return aggregate_by_key(
        stop_pages,
        FETCH_KEY,
        complete="min_by(records IS NOT NULL, page_no)",
        stop_page="min(page_no)",
    )


def with_pagination_status(pages: DataFrame) -> DataFrame:
    """Add each fetch's ``complete`` and ``stop_page``, and flag pages 1 to ``stop_page - 1`` as ``passed``."""
    return look_up(pages, find_stop_pages(pages), FETCH_KEY).selectExpr(
        "*", "page_no BETWEEN 1 AND stop_page - 1 AS passed"
    )


def summarize_fetches(page_status: DataFrame) -> DataFrame:
    """Summarize each fetch: failure counts, total wait time, stop page and record count before that page."""
    return aggregate_by_key(
        page_status,
        FETCH_KEY,
        **{name: f"sum({name})" for name in _REQUEST_METRICS},
        complete="max(complete)",
        stop_page="max(stop_page)",
        records="sum(if(passed, records, 0))",
    )


def extract_records(requests: DataFrame) -> DataFrame:
    """Explode successful requests into one row per record, with its position in the fetch, ingest date and raw JSON."""
    with_ingest_date = requests.withColumn("ingest_date", utc_day("run_at"))
    records = with_ingest_date.select(
        "*", posexplode(_parse_body_records()).alias("position", "record")
    )
    return records.selectExpr(
        *PAGE_KEY, "position + 1 AS record_no", "ingest_date", "record"
    )


def extract_complete_records(requests: DataFrame, page_status: DataFrame) -> DataFrame:
    """Extract records from each page's first successful attempt, skipping incomplete fetches."""
    return extract_records(
        requests.join(
            page_status.filter("complete AND passed"),
            [*PAGE_KEY, "request_id"],
            "left_semi",
        )
    )


def with_event_fields(records: DataFrame) -> DataFrame:
    """Add the event fields used by the star schema, parsed from the JSON in ``record``."""
    return records.withColumn(
        "fields", parse_object_fields("record", EVENT_RECORD)
    ).select(*records.columns, "fields.*")
