"""Stock-outs: how long they last, whether the warehouse could have ended them, what they
cost in sales, and what the shelves need right now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.markets import market_from_location
from stockflow.plans.analytics import location_units, warehouse_stock
from stockflow.plans.inventory import location_lookup
from stockflow.settings import Settings


def stockout_episodes(daily: DataFrame, settings: Settings) -> DataFrame:
    """Unbroken runs of calendar days on which a selling location was out of a variant.

    ``days_refillable`` counts the days on which the market's warehouse held stock of it;
    ``still_out`` tells whether the run reaches the last day known for the series.
    """
    series = ["inventory_location", "variant_id"]
    selling = daily.where(
        F.col("inventory_location").isNotNull() & F.col("variant_id").isNotNull() & ~F.col("inventory_location").isin(*settings.warehouses)
    )
    days = selling.groupBy(*series, "msa", "date").agg(F.max(F.coalesce(F.col("inventory_quantity") <= 0, F.lit(False))).alias("is_out"))
    whole = Window.partitionBy(*series)
    out = days.withColumn("last_tracked", F.max("date").over(whole)).where("is_out")
    # Inside a run the date and the row number rise together.
    runs = out.withColumn("run", F.date_sub("date", F.row_number().over(whole.orderBy("date"))))
    refillable = warehouse_stock(daily, settings).where("_ws > 0").select("date", "msa", "variant_id", F.lit(1).alias("refill"))
    return (
        runs.join(refillable, ["date", "msa", "variant_id"], "left")
        .groupBy(*series, "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            F.count("*").alias("days_out"),
            F.count("refill").alias("days_refillable"),
            (F.max("date") == F.max("last_tracked")).alias("still_out"),
        )
        .drop("run")
    )


def stockout_lost_sales(daily: DataFrame, located_sales: DataFrame) -> DataFrame:
    """Units that a location probably missed to sell while it was out of a variant.

    Each stock-out day should have sold as much as an average day in stock; what it sold
    less than that is lost.  Without a day in stock there is no rate to go by (NULL).
    """
    key = ["location_id", "variant_id"]
    known = F.col("inventory_location").isNotNull() & F.col("location_id").isNotNull() & F.col("variant_id").isNotNull()
    stock = daily.where(known).groupBy(*key, "date").agg(F.sum("inventory_quantity").alias("stock"))
    sold = location_units(located_sales).withColumnRenamed("sale_date", "date")
    days = stock.join(sold, [*key, "date"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    series = Window.partitionBy(*key)
    in_stock, is_out = F.col("stock") > 0, F.col("stock") <= 0
    # The average passes over days that are not in stock.
    rate = F.avg(F.when(in_stock, F.col("units"))).over(series)
    missed = F.when(is_out & F.col("sales_rate").isNotNull(), F.greatest(F.col("sales_rate") - F.col("units"), F.lit(0.0)))
    return (
        days.withColumn("sales_rate", rate)
        .groupBy(*key)
        .agg(
            F.count(F.when(in_stock, 1)).alias("days_in_stock"),
            F.count(F.when(is_out, 1)).alias("days_out"),
            F.max("sales_rate").alias("sales_rate"),
            F.sum(missed).alias("lost_units"),
        )
        .where("days_out > 0")
    )


def restock_needs(stock: DataFrame, variants: DataFrame, locations: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Units that each selling location lacks of its shelf plan, from its current stock.

    The plan is the greatest one that the catalog's latest day names for the variant in the
    location's market.  Warehouses and excluded locations need nothing.
    """
    items = variants.where("id is not null").select("inventory_item_id", F.col("id").alias("variant_id")).distinct()
    markets = (
        location_lookup(locations, settings)
        .where(~F.col("inventory_location").isin(*settings.warehouses))
        .select("location_id", market_from_location("inventory_location", settings.location_market_overrides).alias("msa"))
        .distinct()
    )
    plans = (
        catalog.join(catalog.agg(F.max("date").alias("date")), "date")
        .groupBy(F.col("variant_id_shopify").alias("variant_id"), "msa")
        .agg(F.max(F.col("qty_of_bins").cast("long") * F.col("qty_per_bin")).alias("plan"))
    )
    needs = stock.join(items, "inventory_item_id").join(markets, "location_id").join(plans, ["variant_id", "msa"])
    return needs.withColumn("units_needed", F.col("plan") - F.col("available")).where("units_needed > 0").select(
        "location_id", "inventory_item_id", "variant_id", "msa", "available", "plan", "units_needed"
    )
