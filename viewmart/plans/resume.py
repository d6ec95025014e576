"""Resume paginated fetches after a failed page.

A fetch runs in passes. After each pass, the lake stages the pages of every incomplete fetch up to the failed page,
and the next pass, in this run or a later one, resumes from there. A fetch is ingested once its last page is received.
"""

import logging
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewmart.operators import fetches
from viewmart.operators.cursors import start_points
from viewmart.operators.keyed import aggregate_by_key, look_up, union_by_name
from viewmart.operators.star import tracked
from viewmart.plans.ingest import ingest_events
from viewmart.schemas import FETCH_KEY, PAGE_KEY
from viewmart.sources.lake import Lake
from viewmart.sources.service import DUE_COLUMNS, Service, first_pages, request_pages
from viewmart.workspace import materialize, temporary_steps

log = logging.getLogger(__name__)


class IncompleteFetchError(RuntimeError):
    """Some pages could not be fetched. Earlier pages stay staged, and the next run resumes from the failed pages."""


def get_resume_pages(lake: Lake) -> DataFrame:
    """Return the page at which each incomplete fetch resumes."""
    return lake.open_fetches.read().filter("request_id IS NULL").select(*DUE_COLUMNS)


def get_staged_pages(lake: Lake) -> DataFrame:
    """Return the responses received so far for incomplete fetches."""
    return lake.open_fetches.read().filter("request_id IS NOT NULL")


def ingest_fetch_pass(
    lake: Lake, registry: DataFrame, pending_pages: DataFrame, requests: DataFrame
) -> DataFrame:
    """Process the ``requests`` made from ``pending_pages`` onward: ingest complete fetches and stage the rest.

    Returns the newly fetched pages with the ``request_id`` and ``records`` of their responses. Ingestion runs first
    and is idempotent, so an interrupted pass can be rerun. Fetches for videos no longer registered are discarded.
    """
    responses = tracked(union_by_name([get_staged_pages(lake), requests]), registry)
    # Treat each pending page as an attempt with no response, so its fetch stays open even if no request was made.
    attempts = union_by_name(
        [responses, tracked(pending_pages, registry).withColumn("attempt", lit(1))]
    )
    page_status = materialize(
        fetches.with_pagination_status(materialize(fetches.summarize_pages(attempts)))
    )
    fetched = page_status.filter(
        "request_id IS NOT NULL AND page_no BETWEEN 1 AND stop_page"
    )
    new_pages = fetched.join(
        get_staged_pages(lake), list(PAGE_KEY), "left_anti"
    ).select(*PAGE_KEY, "request_id", "records")
    new_pages = materialize(new_pages)

    ingest_events(lake, registry, responses)
    incomplete = page_status.filter("NOT complete")
    staged_pages = responses.join(
        incomplete.filter("passed"), [*PAGE_KEY, "request_id"], "left_semi"
    )
    resume_pages = aggregate_by_key(incomplete, FETCH_KEY, page_no="max(stop_page)")
    start_dates = aggregate_by_key(attempts, FETCH_KEY, start_date="max(start_date)")
    lake.open_fetches.replace(
        union_by_name([staged_pages, resume_pages.join(start_dates, list(FETCH_KEY))])
    )
    return new_pages


def replay_logged_requests(
    requests: DataFrame, pending_pages: DataFrame, retry: bool = True
) -> DataFrame:
    """Return logged requests from ``pending_pages`` onward. Without ``retry``, keep only each page's first attempt."""
    start_pages = pending_pages.select(*FETCH_KEY, col("page_no").alias("first_page"))
    replayed = (
        look_up(requests, start_pages, FETCH_KEY)
        .filter("page_no >= first_page")
        .drop("first_page")
    )
    if retry:
        return replayed
    return replayed.join(
        aggregate_by_key(requests, PAGE_KEY, attempt="min(attempt)"),
        [*PAGE_KEY, "attempt"],
        "left_semi",
    )


def fetch_events(
    lake: Lake,
    service: Service,
    registry: DataFrame,
    run_at: datetime,
    lookback: timedelta = timedelta(),
) -> None:
    """Resume incomplete fetches, start one for each remaining video, and retry while passes return new pages.

    Raises :class:`IncompleteFetchError` if a retry pass makes no progress; see the ``unfinished_fetches`` report.
    """
    new_fetches = start_points(registry, lake.cursors.read(), lookback).join(
        get_resume_pages(lake), "media_id", "left_anti"
    )
    pending_pages = tracked(get_resume_pages(lake), registry).unionByName(
        first_pages(new_fetches, run_at)
    )
    for pass_number in count(1):
        with temporary_steps():
            pending_pages = materialize(pending_pages)
            new_page_count = ingest_fetch_pass(
                lake, registry, pending_pages, request_pages(service, pending_pages)
            ).count()
        pending_pages = get_resume_pages(lake)
        unfinished = lake.keep_report("unfinished_fetches", pending_pages).count()
        log.info(
            "pass %d gained %d pages; %d fetches are unfinished",
            pass_number,
            new_page_count,
            unfinished,
        )
        if not unfinished:
            return
        if pass_number > 1 and not new_page_count:
            raise IncompleteFetchError(
                f"{unfinished} fetches are unfinished; see {lake.reports}/unfinished_fetches"
            )
