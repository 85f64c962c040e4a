"""Explicit schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketlab.scaling.storage import size_in_bytes

SCHEMAS = {
    "plant_lines": "line_pos long, line string",
    "state_list": "pos long, state string",
    "state_names": "state string, state_name string, country string",
    "presence_probes": "probe_id long, plant string, state string",
    "distance_probes": "probe_id long, state_a string, state_b string",
    "watched_itemsets": "watch_id long, states array<string>",
    "plant_revisions": (
        "revision_id long, plant string, op string, states array<string>, "
        "revised_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "sightings": (
        "sighting_id long, plant string, state string, observer_id long, "
        "observed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "surveys": (
        "survey_id long, state string, plants array<string>, "
        "surveyed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "specimens": (
        "specimen_id long, plant string, habit string, traits array<double>, "
        "measured_at timestamp_ntz"
    ),
    "specimen_pairs": "pair_id long, specimen_a long, specimen_b long",
    # The sales schemas include only the columns needed to build baskets.
    "lineitem": "l_orderkey long, l_partkey long, l_returnflag string",
    "orders": "o_orderkey long, o_custkey long",
    "customer": "c_custkey long, c_nationkey long",
    "nation": "n_nationkey long, n_name string",
    "part": "p_partkey long, p_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's on-disk size in bytes."""
    return size_in_bytes(spark, f"{data_dir}/{name}.parquet")
