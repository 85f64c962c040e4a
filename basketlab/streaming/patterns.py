"""Streaming jobs that maintain item support and frequent itemsets, or apply association rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.functions.items import distinct_names
from basketlab.functions.values import month_number_to_label, month_number
from basketlab.operators.baskets import count_items, support_from_counts
from basketlab.operators.mining.itemsets import Threshold
from basketlab.operators.mining.suggestions import RuleMatcher
from basketlab.scaling.limits import create_local_df
from basketlab.sources.batch_table import BatchTable
from basketlab.sources.flora import as_revisions
from basketlab.sources.month_table import MonthPartitionedTable
from basketlab.sources.tables import SCHEMAS
from basketlab.sources.text import LINE_SCHEMA, parse_baskets
from basketlab.streaming.job import StreamJob, deduplicate_stream
from basketlab.streaming.monthly_counts import MonthlyCounts


class ItemSupport(StreamJob):
    """Maintains per-item and total basket counts from a stream of basket files."""

    schema = LINE_SCHEMA
    file_format = "text"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tallies = BatchTable(
            spark, f"{folder}/counts", "item string, freq long", _get_latest_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return count_items(parse_baskets(stream_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tallies.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the current item support as `item, freq, support`."""
        return support_from_counts(self.tallies.read())


def _get_latest_counts(tallies: DataFrame) -> DataFrame:
    """Return the latest count per item, which is the maximum since running counts never decrease."""
    return tallies.groupBy("item").agg(F.max("freq").alias("freq"))


class RecentItemsets(StreamJob):
    """Maintains frequent plant itemsets over `months` calendar months, ending at the latest survey."""

    schema = SCHEMAS["surveys"]

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Threshold, months: int
    ):
        super().__init__(spark, folder)
        self.threshold, self.months = threshold, months
        self.counts = MonthlyCounts(spark, folder)
        self.itemsets = BatchTable(
            spark, f"{folder}/itemsets", "items array<string>, freq long"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        baskets_df = stream_df.dropna(subset="surveyed_at").select(
            "survey_id", *_monthly_basket_columns()
        )
        return deduplicate_stream(baskets_df, "survey_id").drop("survey_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_id, batch_df)
        stored_months = self.counts.baskets.months()
        window_months = [
            month for month in stored_months if month > stored_months[-1] - self.months
        ]
        itemsets_df = self.counts.mine(
            batch_id, window_months, self.threshold, pooled=True
        )
        self.itemsets.apply(batch_id, itemsets_df.select("items", "freq"))

    def result(self) -> DataFrame:
        """Return the frequent itemsets of the latest window as `items, freq`."""
        return self.itemsets.last_batch()


def _monthly_basket_columns() -> tuple[Column, Column]:
    return month_number("surveyed_at").alias("month"), distinct_names("plants").alias(
        "items"
    )


class MonthlyPairs(StreamJob):
    """Maintains frequent plant pairs per month by incrementally updating the stored counts.

    Surveys with a null event time, or received more than `lateness` after it, go to a side output.
    """

    schema = SCHEMAS["surveys"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Threshold,
        lateness: timedelta,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.lateness = lateness
        self.set_aside = BatchTable(spark, f"{folder}/set_aside", self.schema)
        self.counts = MonthlyCounts(spark, folder)
        output_schema = "month int, items array<string>, freq long, baskets long"
        self.pairs = MonthPartitionedTable(spark, f"{folder}/pairs", output_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "survey_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = F.col("received_at") - F.col("surveyed_at")
        is_on_time = F.coalesce(delay <= F.lit(self.lateness), F.lit(False))
        batch_df.persist()
        try:
            updated_months = self.counts.add(
                batch_id, batch_df.where(is_on_time).select(*_monthly_basket_columns())
            )
            self.set_aside.apply(batch_id, batch_df.where(~is_on_time))
        finally:
            batch_df.unpersist()
        itemsets_df = self.counts.mine(
            batch_id, updated_months, self.threshold, pooled=False, max_size=2
        )
        pairs_df = itemsets_df.where(F.size("items") == 2).withColumnRenamed(
            "group", "month"
        )
        # A marker row with null items ensures each updated month is overwritten, even with no pairs left.
        markers_df = create_local_df(self.spark, list(zip(updated_months)), "month int")
        self.pairs.replace(
            batch_id, pairs_df.unionByName(markers_df, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        """Return frequent pairs as `month, items, freq, baskets`, with months formatted like `2023-04`."""
        return (
            self.pairs.read()
            .dropna(subset="items")
            .withColumn("month", month_number_to_label("month"))
        )


class RuleSuggestions(StreamJob):
    """Suggests the most likely missing state for each `put` revision using static association rules."""

    schema = SCHEMAS["plant_revisions"]

    def __init__(self, spark: SparkSession, folder: str, rules_df: DataFrame):
        super().__init__(spark, folder)
        self.rules = RuleMatcher(rules_df, per_item=False)
        output_schema = "revision_id long, suggestion string, confidence double"
        self.suggestions = BatchTable(spark, f"{folder}/suggestions", output_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        puts_df = (
            as_revisions(stream_df)
            .where(F.col("op") == "put")
            .select("revision_id", "items")
        )
        return deduplicate_stream(puts_df, "revision_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.rules.suggest(batch_df, keep_unmatched=True).drop("antecedent")
        self.suggestions.apply(
            batch_id, scored_df.withColumnRenamed("consequent", "suggestion")
        )

    def result(self) -> DataFrame:
        """Return all suggestions as `revision_id, suggestion, confidence`."""
        return self.suggestions.read()
