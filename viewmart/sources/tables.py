"""Access to a directory of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from viewmart import schemas
from viewmart.operators import star
from viewmart.operators.star import Star, tracked
from viewmart.session import configure
from viewmart.workspace import materialize

TABLE_SCHEMAS = {
    "media_registry": schemas.REGISTRY,
    "ingest_cursors": schemas.CURSORS,
    "raw_events": schemas.RAW_EVENTS,
    "media_snapshots": schemas.SNAPSHOTS,
    "event_pages": schemas.EVENT_PAGES,
    "stats_responses": schemas.LOOKUP_RESPONSES,
    "details_responses": schemas.LOOKUP_RESPONSES,
    "stored_media": schemas.DIM_MEDIA,
    "stored_visitors": schemas.DIM_VISITOR,
    "stored_engagement": schemas.FACT,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}
STORED_STAR_NAMES = ("stored_media", "stored_visitors", "stored_engagement")


class Tables:
    """Lazy access to the input tables in ``folder``. The constructor applies the library's session settings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def registry(self) -> DataFrame:
        return self["media_registry"]

    def tracked(self, name: str) -> DataFrame:
        """Read a table, filtered to registered videos."""
        return tracked(self[name], self.registry)

    def fact(self) -> DataFrame:
        """Build the fact table for registered videos."""
        return tracked(star.build_fact(self["raw_events"]), self.registry)

    def known_fact(self) -> DataFrame:
        """Build the fact table for registered videos, limited to events with a visitor key and a valid timestamp."""
        return star.filter_non_null_keys(self.fact())

    def known_fact_of_all_videos(self) -> DataFrame:
        """Return :meth:`known_fact` without the registry filter, for operators that join the registry themselves."""
        return star.filter_non_null_keys(star.build_fact(self["raw_events"]))

    def dim_media(self) -> DataFrame:
        """Return the latest snapshot of each registered video."""
        return tracked(star.build_dim_media(self["media_snapshots"]), self.registry)

    def dim_visitor(self) -> DataFrame:
        """Return the latest IP address and country for each visitor of a registered video."""
        observations_df = star.get_latest_observations(self["raw_events"], "media_id")
        return star.deduplicate_observations(
            tracked(observations_df, self.registry)
        ).select(*schemas.DIM_VISITOR.names)

    def whole_star(self) -> Star:
        """Build all three star schema tables in a single pass over the events."""
        views_df = materialize(
            tracked(star.build_daily_views(self["raw_events"]), self.registry)
        )
        return star.build_star_from_views(views_df, self.dim_media())

    def stored_star(self) -> Star:
        """Read the star tables written by a previous load, using the declared schemas."""
        return Star(*(self[name] for name in STORED_STAR_NAMES))

    def stored_star_as_written(self) -> Star:
        """Read the stored star tables with schemas inferred from their files, as the quality checks require."""
        return Star(
            *(self.spark.read.parquet(self._path(name)) for name in STORED_STAR_NAMES)
        )
