"""Which variants customers buy together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.plans.sales import since_sales_start
from stockflow.settings import Settings


def baskets(orders: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """The distinct variants bought in each uncancelled order since the sales start, in ascending order.

    A basket holds at most the variants on sale, however many lines an order has.
    """
    live = since_sales_start(orders, settings).where(F.col("cancelled_at").isNull()).select(F.col("id").alias("order_id"))
    bought = lines.where(F.col("variant_id").isNotNull() & (F.col("quantity") > 0)).select(F.col("_sdc_source_key_id").alias("order_id"), "variant_id")
    return bought.join(live, "order_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_set("variant_id")).alias("variants"))


def variants_bought_together(baskets: DataFrame) -> DataFrame:
    """Every pair of variants that some basket holds, with its baskets and its lift.

    A lift of 1.5 means that the pair is bought half as often again as two variants that have
    nothing to do with each other.  Pairs are made inside each basket and summed before they
    are shuffled.
    """
    sold = baskets.select(F.explode("variants").alias("variant")).groupBy("variant").agg(F.count(F.lit(1)).alias("orders"))
    placed = baskets.select("variants", F.posexplode("variants").alias("at", "variant_a"))
    pairs = placed.select("variant_a", F.explode(F.expr("slice(variants, at + 2, size(variants))")).alias("variant_b"))
    both = pairs.groupBy("variant_a", "variant_b").agg(F.count(F.lit(1)).alias("orders_both"))
    counted = both.join(sold.select(F.col("variant").alias("variant_a"), F.col("orders").alias("orders_a")), "variant_a").join(
        sold.select(F.col("variant").alias("variant_b"), F.col("orders").alias("orders_b")), "variant_b"
    )
    all_baskets = baskets.select(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("orders_both") * all_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("variant_a", "variant_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
