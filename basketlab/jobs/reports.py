"""Jobs that write a table or short text report from a basket file and return the written rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.operators.baskets import head_baskets
from basketlab.operators.mining.itemsets import (
    validate_fraction,
    frequent_itemsets,
    top_itemsets,
)
from basketlab.operators.mining.rules import (
    association_rules,
    rule_interest,
    top_interests,
    top_rules,
)
from basketlab.scaling.storage import materialize, publish_table
from basketlab.sources.text import (
    index_baskets,
    read_first_baskets,
    read_baskets,
    write_lines,
)


def load_basket_table(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a basket file into an `id, key, items` table, replacing any previous load."""
    return publish_table(index_baskets(spark, path), f"{output}/baskets")


def head_report(spark: SparkSession, path: str, n: int, output: str) -> DataFrame:
    """Report the first `n` baskets as `id, key, items` without scanning the rest of the input."""
    head = head_baskets(read_first_baskets(spark, path, n), n)
    return _write_report(head, head.columns, output, order="id")


def itemset_report(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float,
    output: str,
) -> DataFrame:
    """Report the top `n` itemsets, ranked by size and then frequency.

    `confidence` does not affect itemsets. It is accepted and validated so that all mining reports
    take the same parameters.
    """
    validate_fraction("confidence", confidence)
    ranked = top_itemsets(frequent_itemsets(read_baskets(spark, path), support), n)
    return _write_report(ranked, ["items", "freq"], output)


def rule_report(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float,
    output: str,
) -> DataFrame:
    """Report the top `n` rules, ranked by antecedent length and then confidence."""
    ranked = top_rules(
        association_rules(read_baskets(spark, path), support, confidence), n
    )
    return _write_report(
        ranked, ["antecedent", F.array("consequent"), "confidence"], output
    )


def interest_report(
    spark: SparkSession,
    path: str,
    n: int,
    support: float,
    confidence: float,
    output: str,
) -> DataFrame:
    """Report the top `n` rules, ranked by antecedent length and then interest."""
    ranked = top_interests(
        rule_interest(read_baskets(spark, path), support, confidence), n
    )
    fields = [
        "antecedent",
        F.array("consequent"),
        "confidence",
        "consequent_freq",
        "interest",
    ]
    return _write_report(ranked, fields, output)


def _write_report(
    top_rows: DataFrame, fields: list[Column | str], output: str, order: str = "rank"
) -> DataFrame:
    df = materialize(top_rows)
    write_lines(
        df.coalesce(1).sortWithinPartitions(order).select(*fields), f"{output}/report"
    )
    return df
