"""Command-line interface for the jobs and built-in queries: ``python -m viewmart --help``.

Exits with status 0 on success and 1 if the quality gate fails. An incomplete fetch or any other failure raises.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewmart import workspace
from viewmart.plans import daily, ingest, publish, rebuild
from viewmart.plans.upkeep import erase_visitors, compact_history
from viewmart.queries import (
    audience,
    dashboard,
    estimates,
    ingestion,
    models,
    quality,
    star,
    streams,
    upkeep,
)
from viewmart.schemas import ERASURE_REQUESTS, REGISTRY
from viewmart.session import build_session
from viewmart.sources.lake import Lake, Target
from viewmart.sources.service import DEFAULT_CONNECTIONS, Service
from viewmart.sources.tables import Tables
from viewmart.streaming.star import refresh_star

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "VIEWMART_API_TOKEN"


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``viewmart.queries``, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            star,
            dashboard,
            quality,
            audience,
            estimates,
            models,
            streams,
            upkeep,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, options.media_buckets)


def _open_populated_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    lake = _open_lake(spark, options)
    if not lake.raw.event_folder.has_data():
        raise SystemExit(f"no events have been landed in {options.lake}")
    return lake


def _open_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    return Target(spark, options.target, options.media_buckets)


def _read_registry(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reader = spark.read.schema(REGISTRY)
    if options.registry.endswith(".csv"):
        return reader.csv(options.registry, header=True, enforceSchema=False)
    return reader.parquet(options.registry)


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Fetch from the service, land, rebuild the star, check it, and publish it if it passes."""
    token = os.environ.get(TOKEN_ENV_VAR)
    if not token:
        raise SystemExit(f"set {TOKEN_ENV_VAR} to the service's API token")
    lake = _open_lake(spark, options)
    registry_df = _read_registry(spark, options)
    if options.full_reload:
        rebuild.reset_cursors(lake)
    service = Service(options.service_url, token, connections=options.connections)
    look_back = timedelta(hours=options.look_back_hours)
    target = _open_target(spark, options)
    return daily.run_live(
        lake, target, registry_df, service, options.today, look_back, options.quarantine
    ).passed


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land recorded responses and merge them into the fact day by day, resuming where an earlier attempt stopped."""
    tables = Tables(spark, options.tables)
    lake = _open_lake(spark, options)
    ingest.ingest_metadata(
        lake, tables.registry, tables["stats_responses"], tables["details_responses"]
    )
    daily.load_pending_days(lake, tables.registry, tables["event_pages"])


def _import_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add an archive with one JSON document per file to the raw zone. Corrupt files are reported and left out."""
    ingest.import_archive(_open_lake(spark, options), options.archive)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the working star from all raw history."""
    rebuild.rebuild_star(
        _open_populated_lake(spark, options),
        _read_registry(spark, options),
        options.quarantine,
    )


def _change_registry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the history of newly registered videos to the working star, and withdraw that of dropped ones."""
    rebuild.apply_registry_change(
        _open_populated_lake(spark, options), _read_registry(spark, options)
    )


def _fold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold the raw zone's old daily loads into weekly ones."""
    compact_history(_open_populated_lake(spark, options), options.before)


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove visitors from the raw zone and the working star, and keep a receipt."""
    erase_visitors(
        _open_populated_lake(spark, options),
        spark.read.schema(ERASURE_REQUESTS).parquet(options.requests),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the raw files that are new since the last refresh into the working star."""
    lake = _open_lake(spark, options)
    refresh_star(
        lake, _read_registry(spark, options), f"{lake.root}/refresh", options.every
    ).awaitTermination()


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the standard quality checks on the working star."""
    return publish.check_lake(
        _open_populated_lake(spark, options), options.today
    ).passed


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check the working star and, if it passes, copy it and the raw zone to the target."""
    return publish.publish_lake(
        _open_populated_lake(spark, options),
        _open_target(spark, options),
        options.today,
    ).passed


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the dashboard's figures from the published star."""
    release = Target(spark, options.target).star.current()
    if release is None:
        raise SystemExit(f"nothing has been published to {options.target}")
    publish.export_dashboard(release.read(), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = get_builtin_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


_SHARED_OPTIONS = {
    "lake": {
        "required": True,
        "help": "folder of the raw zone, the working star and the cursors",
    },
    "target": {"required": True, "help": "folder that consumers read"},
    "registry": {
        "required": True,
        "help": "Parquet table or .csv file with the columns media_id and channel",
    },
    "tables": {"required": True, "help": "folder of <name>.parquet input tables"},
    "quarantine": {
        "action": "store_true",
        "help": "set faulty events aside instead of letting them fail the checks",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "day against which freshness is measured; by default the UTC day",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmart", description="Video engagement analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--scratch",
        help="shared folder for intermediate results; by default spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *shared_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in shared_options:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        if "lake" in shared_options:
            subparser.add_argument(
                "--media-buckets", type=int, help="raw folders per day, for a new lake"
            )
        subparser.set_defaults(action=action, today=datetime.now(UTC).date())
        return subparser

    run_parser = add_command(
        "run", _run, "lake", "target", "registry", "today", "quarantine"
    )
    run_parser.add_argument(
        "--service-url", required=True, help="base URL of the video service's API"
    )
    run_parser.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="requests in flight at most",
    )
    run_parser.add_argument(
        "--look-back-hours",
        type=float,
        default=0,
        help="start this long before each cursor",
    )
    run_parser.add_argument(
        "--full-reload",
        action="store_true",
        help="drop the cursors and load all history again",
    )
    add_command("catch-up", _catch_up, "lake", "tables")
    add_command("import-archive", _import_archive, "lake").add_argument(
        "--archive", required=True, help="its root folder"
    )
    add_command("rebuild", _rebuild, "lake", "registry", "quarantine")
    add_command("change-registry", _change_registry, "lake", "registry")
    fold_parser = add_command("fold", _fold, "lake")
    fold_parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first day that is not folded",
    )
    add_command("erase", _erase, "lake").add_argument(
        "--requests", required=True, help="Parquet: request_id, visitor_key"
    )
    add_command("refresh", _refresh, "lake", "registry").add_argument(
        "--every", help='keep running, as in "5 minutes"'
    )
    add_command("check", _check, "lake", "today")
    add_command("publish", _publish, "lake", "target", "today")
    add_command("dashboard", _dashboard, "target").add_argument(
        "--output", required=True, help="folder for the export"
    )
    query_parser = add_command("query", _query, "tables")
    query_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def execute(spark: SparkSession, argv: Sequence[str] | None) -> int:
    """Run one command in an existing session and return its exit status."""
    options = _build_parser().parse_args(argv)
    return 1 if options.action(spark, options) is False else 0


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    spark = build_session(
        "viewmart",
        options.master,
        options.scratch and {"spark.checkpoint.dir": options.scratch},
    )
    try:
        return execute(spark, argv)
    finally:
        workspace.release(spark)
        spark.stop()
