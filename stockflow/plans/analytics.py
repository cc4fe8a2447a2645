"""Operational views derived from the reports: restock totals, shortfalls, overstock,
days of supply, weekly rollups, sales rankings and approximate dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.markets import lookup_code
from stockflow.functions.quantities import days_of_supply, whole_bin_restock
from stockflow.operators.rolling import trailing_sum
from stockflow.plans.sales import order_date, since_sales_start
from stockflow.settings import Settings


def restock_totals_by_market(report: DataFrame, settings: Settings) -> DataFrame:
    """Units each market must send per day and variant to its selling locations."""
    selling = report.where(~F.col("inventory_location").isin(*settings.warehouses) & (F.col("qty_replenishment") > 0))
    return selling.groupBy("date", "msa", "variant_id").agg(
        F.sum("qty_replenishment").alias("units_needed"), F.count_distinct("inventory_location").alias("locations")
    )


def warehouse_stock(daily: DataFrame, settings: Settings) -> DataFrame:
    """Stock and name of the market warehouse per day, market and variant."""
    held = daily.where(F.col("inventory_location").isin(*settings.warehouses)).groupBy("date", "msa", "variant_id")
    return held.agg(F.sum("inventory_quantity").alias("_ws"), F.min("inventory_location").alias("warehouse"))


def warehouse_pick_list(report: DataFrame, daily: DataFrame, settings: Settings) -> DataFrame:
    """Units to pick for each selling location, within the market warehouse's stock.

    A location needs the greatest restock quantity that its report rows name.  Scarce
    stock goes to the greatest needs first, then by location name.
    """
    selling = report.where(~F.col("inventory_location").isin(*settings.warehouses) & (F.col("qty_replenishment") > 0))
    key = ["date", "msa", "variant_id"]
    needs = selling.groupBy(*key, "inventory_location").agg(F.max("qty_replenishment").alias("units_needed"))
    stocked = needs.join(warehouse_stock(daily, settings).where("_ws > 0"), key)
    served_before = Window.partitionBy(*key).orderBy(F.desc("units_needed"), "inventory_location").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_ws") - F.coalesce(F.sum("units_needed").over(served_before), F.lit(0))
    return stocked.select(
        "date",
        "msa",
        "warehouse",
        "variant_id",
        "inventory_location",
        "units_needed",
        F.col("_ws").cast("long").alias("warehouse_stock"),
        F.greatest(F.least("units_needed", left), F.lit(0)).cast("long").alias("units_to_pick"),
    )


def warehouse_shortfall(totals: DataFrame, daily: DataFrame, settings: Settings) -> DataFrame:
    """Restock demand against the market warehouse's stock, with the uncovered units."""
    joined = totals.join(warehouse_stock(daily, settings), ["date", "msa", "variant_id"], "left").withColumn(
        "warehouse_stock", F.coalesce(F.col("_ws"), F.lit(0)).cast("long")
    )
    short = F.when(F.col("warehouse_stock") > 0, F.col("units_needed") - F.col("warehouse_stock")).otherwise(F.col("units_needed"))
    return joined.select(
        "date", "msa", "variant_id", "units_needed", "warehouse_stock", F.greatest(short, F.lit(0)).cast("long").alias("shortfall")
    )


def overstock_by_location(report: DataFrame) -> DataFrame:
    """Variants above their shelf plan and the excess units, per day and location."""
    over = report.where(F.col("qty_replenishment") < 0)
    return over.groupBy("date", "inventory_location").agg(
        F.count_distinct("variant_id").alias("variants"), (-F.sum("qty_replenishment")).alias("excess_units")
    )


def whole_bin_restock_report(report: DataFrame) -> DataFrame:
    """Restock in whole bins for every location report row."""
    current, refill, units = whole_bin_restock("qty_of_bins", "qty_per_bin", "inventory_quantity")
    return report.select(
        "date",
        "inventory_location",
        "variant_id",
        "msa",
        "inventory_quantity",
        "qty_per_bin",
        "qty_of_bins",
        current.alias("qty_of_bins_current"),
        refill.alias("bin_replenishment"),
        units.alias("qty_replenishment"),
    )


def days_of_supply_by_market(scorecard: DataFrame, settings: Settings) -> DataFrame:
    """Days each scorecard row's stock lasts at the previous week's sales rate."""
    return scorecard.select(
        "date",
        "msa",
        "variant_id",
        "inventory_quantity",
        "last_7_days_sku_sales",
        days_of_supply("inventory_quantity", "last_7_days_sku_sales", settings.trailing_days).alias("days_of_supply"),
    )


def location_units(located_sales: DataFrame) -> DataFrame:
    """Net units sold per location, variant and order day."""
    return (
        located_sales.where(F.col("sales_location_id").isNotNull() & F.col("variant_id").isNotNull())
        .groupBy(F.col("sales_location_id").alias("location_id"), "variant_id", F.col("local_order_date").alias("sale_date"))
        .agg((F.sum("sales_quantity") - F.sum("refund_quantity")).alias("units"))
    )


def days_of_supply_by_location(daily: DataFrame, located_sales: DataFrame, settings: Settings) -> DataFrame:
    """Days each location's stock lasts at its own sales rate over the previous days.

    Daily sales per (location, variant) are spread to the ``trailing_days`` days they
    count for and summed there: an aggregate with partial aggregation instead of a
    per-key window, so a location or variant with most of the sales is still split
    over many tasks.
    """
    stock = (
        daily.where(F.col("location_id").isNotNull() & F.col("variant_id").isNotNull())
        .groupBy("date", "location_id", "variant_id")
        .agg(F.sum("inventory_quantity").alias("stock"))
    )
    spread = location_units(located_sales).select(
        "location_id",
        "variant_id",
        "units",
        F.explode(F.sequence(F.date_add("sale_date", 1), F.date_add("sale_date", settings.trailing_days))).alias("date"),
    )
    trailing = spread.groupBy("date", "location_id", "variant_id").agg(F.sum("units").alias("_sales"))
    joined = stock.join(trailing, ["date", "location_id", "variant_id"], "left").withColumn(
        "sales_7d", F.coalesce(F.col("_sales"), F.lit(0)).cast("long")
    )
    return joined.select(
        "date", "location_id", "variant_id", "stock", "sales_7d",
        days_of_supply("stock", "sales_7d", settings.trailing_days).alias("days_of_supply"),
    )


def weekly_market_rollup(scorecard: DataFrame) -> DataFrame:
    """Weekly net sales, scorecard rows and stocked variants per market and category."""
    return scorecard.groupBy(T.week_start("date").alias("week_start"), "msa", "macro_category").agg(
        F.sum("sku_sales_quantity").alias("net_units"),
        F.count(F.lit(1)).alias("score_rows"),
        F.count_distinct("variant_id").alias("variants"),
    )


def category_sales_by_market(net_sales: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Daily net units per market and macro category, counting sales on days without
    a stock row; a sale in several categories counts once under each."""
    sales = net_sales.withColumn("msa", lookup_code("schema_src", settings.shop_to_market))
    cats = catalog.select(
        F.col("date").alias("local_order_date"), F.col("variant_id_shopify").alias("variant_id"), "msa", "macro_category"
    ).distinct()
    joined = sales.join(cats, ["local_order_date", "variant_id", "msa"], "left")
    return joined.groupBy("local_order_date", "msa", "macro_category").agg(F.sum("sku_sales_quantity").alias("net_units"))


def stock_sales_reconciliation(shop_stock: DataFrame, net_sales: DataFrame) -> DataFrame:
    """Units received or adjusted per day, shop and variant: stock change plus net sales."""
    keyed = shop_stock.where(F.col("schema_src").isNotNull() & F.col("variant_id").isNotNull()).select(
        "date", "schema_src", "variant_id", "inventory_quantity"
    )
    previous = keyed.select(
        F.date_add("date", 1).alias("date"), "schema_src", "variant_id", F.col("inventory_quantity").alias("_prev")
    )
    sales = net_sales.select(F.col("local_order_date").alias("date"), "schema_src", "variant_id", "sku_sales_quantity")
    joined = keyed.join(previous, ["date", "schema_src", "variant_id"], "inner").join(
        sales, ["date", "schema_src", "variant_id"], "left"
    )
    change = F.col("inventory_quantity") - F.col("_prev")
    net = F.coalesce(F.col("sku_sales_quantity"), F.lit(0)).cast("long")
    return joined.select(
        "date", "schema_src", "variant_id", change.alias("stock_change"), net.alias("net_sales"), (change + net).alias("implied_receipts")
    )


def refund_rate_by_variant(lines: DataFrame) -> DataFrame:
    """Units sold, units refunded and the refund rate per variant."""
    return (
        lines.where(F.col("variant_id").isNotNull())
        .groupBy("variant_id")
        .agg(F.sum("sales_quantity").alias("units_sold"), F.sum("refund_quantity").alias("units_refunded"))
        .withColumn(
            "refund_rate",
            F.when(F.col("units_sold") != 0, F.col("units_refunded").cast("double") / F.col("units_sold").cast("double")),
        )
    )


def cancelled_order_share(orders: DataFrame, settings: Settings) -> DataFrame:
    """Orders and the share cancelled per shop and order day."""
    rows = since_sales_start(orders, settings).select("schema_src", order_date(settings).alias("local_order_date"), "id", "cancelled_at")
    return (
        rows.groupBy("schema_src", "local_order_date")
        .agg(
            F.count_distinct("id").alias("orders"),
            F.count_distinct(F.when(F.col("cancelled_at").isNotNull(), F.col("id"))).alias("cancelled_orders"),
        )
        .withColumn("cancelled_share", F.col("cancelled_orders").cast("double") / F.col("orders").cast("double"))
    )


def market_sales(net_sales: DataFrame, settings: Settings) -> DataFrame:
    """Net sales rows with a known variant and a mapped market."""
    return net_sales.withColumn("msa", lookup_code("schema_src", settings.shop_to_market)).where(
        F.col("variant_id").isNotNull() & F.col("msa").isNotNull()
    )


def top_variants_per_market_week(net_sales: DataFrame, settings: Settings, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best-selling variants by net units per market and week."""
    weekly = (
        market_sales(net_sales, settings)
        .groupBy("msa", T.week_start("local_order_date").alias("week_start"), "variant_id")
        .agg(F.sum("sku_sales_quantity").alias("net_units"))
    )
    w = Window.partitionBy("msa", "week_start").orderBy(F.col("net_units").desc(), F.col("variant_id").asc())
    return (
        weekly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("msa", "week_start", F.col("rank").cast("int").alias("rank"), "variant_id", "net_units")
    )


def trailing_sales_custom_window(net_sales: DataFrame, settings: Settings, window_days: int = 28) -> DataFrame:
    """Net units per day, market and variant with the sum over the previous ``window_days`` days."""
    daily = (
        market_sales(net_sales, settings)
        .groupBy("local_order_date", "msa", "variant_id")
        .agg(F.sum("sku_sales_quantity").alias("net_units"))
    )
    return daily.withColumn(
        "trailing_units", trailing_sum("net_units", ["msa", "variant_id"], "local_order_date", window_days)
    )


def approx_distinct_in_stock(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct in-stock variants per day and market (HyperLogLog++)."""
    stocked = daily.where(F.col("msa").isNotNull() & (F.col("inventory_quantity") > 0) & F.col("variant_id").isNotNull())
    return stocked.groupBy("date", "msa").agg(F.approx_count_distinct("variant_id", rsd).cast("double").alias("in_stock_variants"))


def approx_stock_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of location stock per day and market."""
    rows = daily.where(F.col("msa").isNotNull() & F.col("inventory_quantity").isNotNull())
    q = F.percentile_approx("inventory_quantity", [0.5, 0.9], accuracy)
    return rows.groupBy("date", "msa").agg(q.alias("_q")).select(
        "date", "msa", F.col("_q")[0].cast("long").alias("median_quantity"), F.col("_q")[1].cast("long").alias("p90_quantity")
    )


def approx_distinct_variants_sold(net_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct variants with positive net sales per shop and week."""
    sold = net_sales.where(F.col("variant_id").isNotNull() & (F.col("sku_sales_quantity") > 0))
    return sold.groupBy("schema_src", T.week_start("local_order_date").alias("week_start")).agg(
        F.approx_count_distinct("variant_id", rsd).cast("double").alias("variants_sold")
    )
