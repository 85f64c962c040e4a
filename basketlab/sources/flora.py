"""Load the plant checklist and field records and map them to the operators' input schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import is_non_empty, distinct_names
from basketlab.functions.vectors import is_valid_vector
from basketlab.sources.tables import read_table, table_bytes
from basketlab.sources.text import parse_baskets, write_ordered_text

NUM_TRAITS = 12
MIN_SPLIT_BYTES = 4 * 2**20
BYTES_PER_TEXT_FILE = 64 * 2**20


def checklist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the checklist as `id, line`, where `id` is the line's position in the file.

    Repartition tables too small for one split per core, since parsing costs more than the shuffle.
    """
    lines = read_table(spark, data_dir, "plant_lines").withColumnRenamed(
        "line_pos", "id"
    )
    cores = spark.sparkContext.defaultParallelism
    if table_bytes(spark, data_dir, "plant_lines") < cores * MIN_SPLIT_BYTES:
        return lines.repartition(cores, "id")
    return lines


def checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one `id, key, items` basket per checklist line, with the plant's states as items."""
    return parse_baskets(checklist_lines(spark, data_dir), "line")


def export_checklist(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Export the checklist table as basket files under `output_dir` and return their path."""
    path = f"{output_dir}/checklist"
    num_files_by_size = (
        table_bytes(spark, data_dir, "plant_lines") // BYTES_PER_TEXT_FILE
    )
    num_files = max(2, spark.sparkContext.defaultParallelism, num_files_by_size)
    write_ordered_text(
        read_table(spark, data_dir, "plant_lines"), "line_pos", path, num_files
    )
    return path


def listed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ordered states eligible for clustering and seed sampling as `pos, entity`."""
    return read_table(spark, data_dir, "state_list").withColumnRenamed(
        "state", "entity"
    )


def as_revisions(plant_revisions: DataFrame) -> DataFrame:
    """Rename the revision feed's columns to match the basket schema."""
    return plant_revisions.withColumnsRenamed({"plant": "key", "states": "items"})


def as_survey_baskets(surveys: DataFrame) -> DataFrame:
    """Deduplicate surveys by ID and return each survey's distinct plants as `items`."""
    deduplicated = surveys.dropDuplicates(["survey_id"])
    return deduplicated.withColumn("items", distinct_names("plants")).drop("plants")


def survey_baskets(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read surveys as baskets of plants. The `where` predicate is pushed down to the scan."""
    surveys = read_table(spark, data_dir, "surveys")
    return as_survey_baskets(surveys if where is None else surveys.where(where))


def filter_complete_sightings(sightings: DataFrame) -> DataFrame:
    """Keep sightings with a non-empty plant and state. Duplicates are not removed."""
    return sightings.where((F.col("plant") != "") & (F.col("state") != ""))


def has_valid_basket_tokens() -> Column:
    """Check that a sighting's plant and state are both valid tokens for a basket line."""
    has_no_delimiters = ~F.concat("plant", "state").rlike("[,\r\n]")
    return is_non_empty("plant") & is_non_empty("state") & has_no_delimiters


def has_valid_traits() -> Column:
    """Check that a specimen's measurements form a complete, finite vector."""
    return is_valid_vector("traits", NUM_TRAITS)


def as_specimen_points(specimens: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `entity, vector` and `extra_cols` for specimens with valid traits."""
    return specimens.where(has_valid_traits()).select(
        F.col("specimen_id").alias("entity"),
        F.col("traits").alias("vector"),
        *extra_cols,
    )


def specimen_points(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Read specimens as dense feature vectors."""
    return as_specimen_points(read_table(spark, data_dir, "specimens"), *extra_cols)
