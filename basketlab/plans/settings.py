"""Thresholds, random seeds and output columns shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlab.functions.items import join_sorted_items
from basketlab.operators.mining.itemsets import Threshold

REPORT_ROWS = 15
MIN_CONFIDENCE = 0.3
# States are few and frequent. Plants are many and sparse, so a minimum count filters out noise.
STATE_SUPPORT = 0.1
PLANT_THRESHOLD = Threshold(support=0.01, count=5)

SEED = 123
SEEDS = (123, 7070, 28447)
NUM_CLUSTERS = 10
NUM_COARSE_CLUSTERS = 3
# Models are trained on data before this year, and evaluated or refreshed on the rest.
HOLDOUT_YEAR = 2024


def format_itemset(col_name: str) -> Column:
    """Format an itemset column as a sorted, comma-separated string, keeping the column name."""
    return join_sorted_items(col_name).alias(col_name)


def itemset_columns() -> list[Column]:
    """Return the output columns `items, size, freq`."""
    return [format_itemset("items"), F.size("items").alias("size"), F.col("freq")]


def rule_columns(*metric_cols: str) -> list[Column | str]:
    """Return the output columns `antecedent, consequent`, followed by `metric_cols`."""
    return [format_itemset("antecedent"), "consequent", *metric_cols]


def interest_columns() -> list[Column | str]:
    """Return the output columns `antecedent, consequent, confidence, consequent_freq, interest`."""
    return rule_columns("confidence", "consequent_freq", "interest")
