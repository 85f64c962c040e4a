"""Apply revisions to a basket table: `put` upserts a key's whole basket and `delete` removes it.

A key's version is its latest revision. Deletes are retained as tombstones, so a late-arriving older
`put` cannot restore the key, and versions can be merged in any order and any grouping.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import distinct_names
from basketlab.operators.baskets import latest_baskets
from basketlab.sources.batch_table import BatchTable

VERSION_SCHEMA = "key string, op string, items array<string>, revised_at timestamp_ntz, revision_id long"


def is_valid_revision() -> Column:
    """Return whether a revision has a key, a timestamp and a known operation. Never null."""
    is_known_op = F.coalesce(F.col("op").isin("put", "delete"), F.lit(False))
    return is_known_op & F.col("key").isNotNull() & F.col("revised_at").isNotNull()


def baskets_to_versions(baskets: DataFrame) -> DataFrame:
    """Convert each key's latest basket to an initial version that any revision overrides."""
    return latest_baskets(baskets).select(
        "key",
        F.lit("put").alias("op"),
        distinct_names("items").alias("items"),
        F.lit(None).cast("timestamp_ntz").alias("revised_at"),
        F.lit(None).cast("long").alias("revision_id"),
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert revisions to versions, dropping invalid ones."""
    valid = revisions.where(is_valid_revision())
    return valid.select(
        "key", "op", distinct_names("items").alias("items"), "revised_at", "revision_id"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, breaking ties by the highest revision ID."""
    version = F.struct("op", "items", "revised_at", "revision_id")
    latest = F.max_by(version, F.struct("revised_at", "revision_id")).alias("winner")
    return versions.groupBy("key").agg(latest).select("key", "winner.*")


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Return the versions that are not tombstones."""
    return versions.where(F.col("op") == "put")


def version_table(spark: SparkSession, path: str) -> BatchTable:
    """Return a persistent basket table that upserts batches of versions."""
    return BatchTable(spark, path, VERSION_SCHEMA, merge=latest_versions)
