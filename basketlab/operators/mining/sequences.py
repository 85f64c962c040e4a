"""Sequential pattern mining by prefix growth (Pei et al., PrefixSpan, 2001)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.operators.mining.itemsets import Threshold
from basketlab.scaling.joins import lookup_join, salted_join
from basketlab.scaling.storage import materialize


def frequent_sequences(events: DataFrame, threshold: Threshold) -> DataFrame:
    """Return `pattern, freq` for frequent patterns whose items occur at strictly increasing times.

    `events` has the columns `sequence, time, item`. Rows containing nulls are dropped, duplicate
    rows have no effect, and an item may repeat within a pattern.

    Extending a pattern only requires its earliest end time in each sequence, so each level keeps
    one row per sequence and pattern. Sequences are never collected into a single row, and very
    long ones are split across tasks.
    """
    events = events.select("sequence", "time", "item").dropna()
    min_count = threshold.of(events.select("sequence").distinct().count())
    matches = events.select("sequence", F.array("item").alias("pattern"), "time")
    levels = []
    while True:
        end_times = materialize(
            matches.groupBy("sequence", "pattern").agg(F.min("time").alias("end"))
        )
        counts = end_times.groupBy("pattern").agg(F.count("*").alias("freq"))
        levels.append(materialize(counts.where(F.col("freq") >= min_count)))
        if levels[-1].isEmpty():
            return reduce(DataFrame.union, levels)
        # Suffixes of frequent patterns are frequent, so extensions must end in one of these items.
        last_items = levels[-1].select(F.element_at("pattern", -1).alias("item"))
        events = materialize(
            lookup_join(events, last_items, ["item"], "left_semi").distinct()
        )
        prefixes = lookup_join(end_times, levels[-1], ["pattern"], "left_semi")
        later_events = salted_join(events, prefixes, ["sequence"]).where(
            F.col("time") > F.col("end")
        )
        matches = later_events.withColumn(
            "pattern", F.array_append("pattern", F.col("item"))
        )
