"""Baskets built from the order lines of a sales schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.scaling.joins import lookup_join, salted_join
from basketlab.sources.tables import read_table


def returned_part_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a `key, items` basket per returned part, with the returning customers' nations."""
    returns = (
        read_table(spark, data_dir, "lineitem")
        .where((F.col("l_returnflag") == "R") & F.col("l_partkey").isNotNull())
        .select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("key"))
    )
    orders = read_table(spark, data_dir, "orders").toDF("order", "customer")
    customers = read_table(spark, data_dir, "customer").toDF("customer", "nation")
    nations = read_table(spark, data_dir, "nation").toDF("nation", "item")
    order_nations = salted_join(orders, customers, ["customer"]).drop("customer")
    part_nations = lookup_join(
        salted_join(returns, order_nations, ["order"]), nations, ["nation"]
    )
    return part_nations.groupBy("key").agg(F.collect_set("item").alias("items"))


def order_type_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a `key, items` basket of part types per order. Unmatched parts add no items."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("key"), F.col("l_partkey").alias("part")
    )
    part_types = (
        read_table(spark, data_dir, "part")
        .toDF("part", "item")
        .where(F.col("item") != "")
    )
    order_part_types = salted_join(line_items, part_types, ["part"], "left")
    return order_part_types.groupBy("key").agg(F.collect_set("item").alias("items"))
