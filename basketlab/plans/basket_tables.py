"""Load, validate, build and update basket tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import join_sorted_items
from basketlab.functions.report import format_report_line
from basketlab.jobs.reports import head_report, load_basket_table
from basketlab.operators.baskets import count_items, validate_lines, restrict_items
from basketlab.operators.revisions import (
    baskets_to_versions,
    is_valid_revision,
    latest_versions,
    drop_tombstones,
    revisions_to_versions,
    version_table,
)
from basketlab.scaling.ordering import split_by_range
from basketlab.scaling.storage import materialize, new_scratch_path, write_table
from basketlab.sources import flora
from basketlab.sources.tables import read_table
from basketlab.sources.text import read_text, write_lines, write_text

HEAD_ROWS = 11
REVISION_BATCHES = 3


def basket_file_head(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first baskets of the checklist file with their line numbers and report lines."""
    output = output or new_scratch_path(spark, "head")
    path = flora.export_checklist(spark, data_dir, output)
    head = head_report(spark, path, HEAD_ROWS, output).toDF("id", "plant", "states")
    return head.withColumn("report_line", format_report_line(head))


def basket_table_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the checklist files into one table of parsed baskets with line numbers."""
    output = output or new_scratch_path(spark, "load")
    path = flora.export_checklist(spark, data_dir, output)
    return load_basket_table(spark, path, output).toDF("id", "plant", "states")


def basket_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each survey as a report line and read the text back."""
    path = f"{output or new_scratch_path(spark, 'export')}/surveys"
    write_lines(
        read_table(spark, data_dir, "surveys").select("survey_id", "state", "plants"),
        path,
    )
    return read_text(spark, path).toDF("report_line")


def basket_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the checklist lines and return one row per validation error.

    Clean and quarantined lines are written to separate partitions.
    """
    output = output or new_scratch_path(spark, "validation")
    known_states = read_table(spark, data_dir, "state_names").select(
        F.col("state").alias("entity")
    )
    validated = validate_lines(flora.checklist_lines(spark, data_dir), known_states)
    status = F.when(F.size("problems") == 0, "clean").otherwise("quarantined")
    lines = validated.withColumnRenamed("id", "line_pos").withColumn("verdict", status)
    stored = write_table(lines, f"{output}/lines", partition_by="verdict")
    quarantined = stored.where(F.col("verdict") == "quarantined")
    return quarantined.select("line_pos", F.explode("problems").alias("problem"))


def state_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each state code's presence in the checklist, candidate list and name lookup table."""
    state_counts = (
        count_items(flora.checklist(spark, data_dir))
        .dropna()
        .toDF("state", "line_count")
    )
    listed_states = read_table(spark, data_dir, "state_list").withColumn(
        "listed", F.lit(True)
    )
    state_names = read_table(spark, data_dir, "state_names").withColumn(
        "named", F.lit(True)
    )
    return (
        state_counts.join(listed_states, "state", "full")
        .join(state_names, "state", "full")
        .select("state", "line_count", "listed", "named", "state_name")
        .fillna({"line_count": 0, "listed": False, "named": False})
    )


def listed_state_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each basket to the listed states and count the dropped tokens."""
    baskets = flora.checklist(spark, data_dir)
    listed_states = flora.listed_states(spark, data_dir)
    dropped_count = F.size("items") - F.size("states")
    filtered = restrict_items(baskets, listed_states, "states").select(
        "id", "key", "states", dropped_count
    )
    return filtered.toDF("line_pos", "plant", "states", "dropped")


def baskets_from_sightings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a basket file from individual sightings, quarantining those with invalid tokens."""
    output = output or new_scratch_path(spark, "sighted")
    sightings = read_table(spark, data_dir, "sightings")
    write_table(
        sightings.where(~flora.has_valid_basket_tokens()).distinct(),
        f"{output}/quarantine",
    )
    valid_sightings = sightings.where(flora.has_valid_basket_tokens()).select(
        "sighting_id", "plant", "state"
    )
    states = F.collect_set("state")
    baskets = materialize(
        valid_sightings.distinct()
        .groupBy("plant")
        .agg(
            F.concat_ws(",", "plant", join_sorted_items(states)).alias("line"),
            F.size(states).alias("state_count"),
            F.count("*").alias("sighting_count"),
        )
    )
    write_text(baskets.select("line"), f"{output}/baskets")
    return baskets


def basket_revision_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge revisions into the stored checklist in arrival order and return the result."""
    output = output or new_scratch_path(spark, "merge")
    table = version_table(spark, f"{output}/baskets")
    table.apply(0, baskets_to_versions(flora.checklist(spark, data_dir)))
    change_feed = read_table(spark, data_dir, "plant_revisions")
    revisions = flora.as_revisions(change_feed)
    write_table(
        revisions.where(~is_valid_revision()).toDF(*change_feed.columns),
        f"{output}/quarantine",
    )
    batches = split_by_range(revisions, "received_at", REVISION_BATCHES)
    for batch_id, batch in enumerate(batches, start=1):
        table.apply(batch_id, latest_versions(revisions_to_versions(batch)))
    merged = drop_tombstones(table.compact()).select(
        "key", join_sorted_items("items"), "revision_id"
    )
    return merged.toDF("plant", "states", "revision_id")
