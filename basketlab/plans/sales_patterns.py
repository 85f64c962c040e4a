"""Market basket analyses on the sales schema."""

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators.mining.rules import (
    association_rules,
    rule_interest,
    top_interests,
)
from basketlab.plans.settings import (
    MIN_CONFIDENCE,
    REPORT_ROWS,
    interest_columns,
    rule_columns,
)
from basketlab.sources.sales import order_type_baskets, returned_part_baskets

RETURN_SUPPORT = 0.04
ORDER_SUPPORT = 0.01


def returned_part_nation_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top rules between nations that return the same parts, by length, then interest."""
    scored_rules = rule_interest(
        returned_part_baskets(spark, data_dir), RETURN_SUPPORT, MIN_CONFIDENCE
    )
    return top_interests(scored_rules, REPORT_ROWS).select("rank", *interest_columns())


def order_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between part types that are ordered together."""
    rules = association_rules(
        order_type_baskets(spark, data_dir), ORDER_SUPPORT, MIN_CONFIDENCE
    )
    return rules.select(*rule_columns("freq", "confidence"))
