"""Streaming jobs that build basket tables and state vectors from revisions and sightings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.outings import (
    SLOT_SCHEMA,
    merge_slots,
    sessionize_slots,
    aggregate_time_slots,
)
from basketlab.operators.revisions import (
    is_valid_revision,
    latest_versions,
    revisions_to_versions,
    version_table,
)
from basketlab.sources.batch_table import BatchTable
from basketlab.sources.flora import as_revisions, filter_complete_sightings
from basketlab.sources.tables import SCHEMAS
from basketlab.streaming.job import StreamJob, deduplicate_stream


class BasketUpserts(StreamJob):
    """Upserts each plant's latest revision in any arrival order and quarantines invalid ones."""

    schema = SCHEMAS["plant_revisions"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = version_table(spark, f"{folder}/baskets")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", self.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        revisions = as_revisions(batch_df)
        self.quarantine.apply(
            batch_id, revisions.where(~is_valid_revision()).toDF(*batch_df.columns)
        )
        self.versions.apply(batch_id, latest_versions(revisions_to_versions(revisions)))

    def result(self) -> DataFrame:
        """Return `key, op, items, revised_at, revision_id`, including tombstones."""
        return self.versions.read()


class IncidencePairs(StreamJob):
    """Maintains the sighting count and first and last observation times per state and plant."""

    schema = SCHEMAS["sightings"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_schema = (
            "state string, plant string, sighting_count long, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz"
        )
        self.pairs = BatchTable(
            spark, f"{folder}/pairs", table_schema, merge=_aggregate_pairs
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sightings = filter_complete_sightings(stream).select(
            "sighting_id", "state", "plant", "observed_at"
        )
        return deduplicate_stream(sightings, "sighting_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        observed_at = F.col("observed_at")
        pairs = batch_df.withColumns(
            {
                "sighting_count": F.lit(1),
                "first_seen": observed_at,
                "last_seen": observed_at,
            }
        )
        self.pairs.apply(batch_id, _aggregate_pairs(pairs))

    def result(self) -> DataFrame:
        """Return `state, plant, sighting_count, first_seen, last_seen`."""
        return self.pairs.read()


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("state", "plant").agg(
        F.sum("sighting_count").alias("sighting_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


class OutingBaskets(StreamJob):
    """Sessionizes each observer's sightings into outings. Late data can merge two sessions."""

    schema = SCHEMAS["sightings"]

    def __init__(self, spark: SparkSession, folder: str, session_gap: timedelta):
        super().__init__(spark, folder)
        self.pause = session_gap
        self.slots = BatchTable(
            spark, f"{folder}/slots", SLOT_SCHEMA, merge=merge_slots
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = stream.select(
            "sighting_id",
            F.col("observer_id").alias("observer"),
            F.col("observed_at").alias("time"),
            F.nullif("plant", F.lit("")).alias("item"),
        )
        return deduplicate_stream(records, "sighting_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.apply(batch_id, aggregate_time_slots(batch_df, self.pause))

    def result(self) -> DataFrame:
        """Return `observer, started_at, ended_at, records, items`."""
        return sessionize_slots(self.slots.read(), self.pause)
