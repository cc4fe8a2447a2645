"""The three reports: location restock, warehouse-gated restock and the market scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.markets import lookup_code
from stockflow.functions.quantities import restock_quantity, zero_if_null
from stockflow.operators.rolling import same_day_count, trailing_sum
from stockflow.settings import Settings

STOCK_SALES_COLUMNS = [
    "date",
    "last_7_days_begin",
    "day_of_week",
    "msa",
    "variant_id",
    "inventory_quantity",
    "sku_sales_quantity",
    "macro_category",
    "micro_category",
    "target_selection",
    "load_timestamp",
]

DAYS_IN_BLOCK = 64  # bits of a long

SCORECARD_COLUMNS = [*STOCK_SALES_COLUMNS, "last_7_days_sku_sales"]


def location_restock_report(daily: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Stock, shelf plan and restock quantity for every stock row the day's market
    catalog carries.  Unmatched stock is dropped; conflicting catalog rows multiply."""
    joined = daily.join(
        catalog,
        (daily["date"] == catalog["date"])
        & (daily["variant_id"] == catalog["variant_id_shopify"])
        & (daily["msa"] == catalog["msa"]),
        "inner",
    )
    return joined.select(
        daily["date"],
        catalog["load_timestamp"].alias("product_updated_at"),
        T.to_zone(T.as_of_literal(settings.as_of), settings.report_timezone).alias("updated_timestamp"),
        daily["inventory_location"],
        daily["variant_id"],
        daily["sku_id"],
        catalog["product_name"],
        catalog["macro_category"],
        catalog["micro_category"],
        daily["inventory_quantity"],
        daily["current_inventory_indicator"],
        F.lower(catalog["target_selection"]).alias("target_selection"),
        catalog["qty_per_bin"],
        catalog["qty_of_bins"],
        restock_quantity(catalog["qty_of_bins"], catalog["qty_per_bin"], daily["inventory_quantity"]).alias("qty_replenishment"),
        daily["msa"],
    )


def warehouse_gated_restock_report(report: DataFrame, settings: Settings) -> DataFrame:
    """Rows of the location report whose (date, variant, market) has a warehouse row
    with positive stock.

    The days on which a warehouse holds a variant are kept as bits, one number for 64 days.
    That makes the keys of stocked warehouse rows few enough to be broadcast, also those of a
    large report, which is then neither shuffled nor sorted.  Pass a stored report: it is read twice.
    """
    day = F.unix_date("date")
    block, bit = F.floor(day / DAYS_IN_BLOCK), F.pmod(day, F.lit(DAYS_IN_BLOCK)).cast("int")
    keys = ["variant_id", "msa", "_block"]
    stocked = (
        report.where(F.col("inventory_location").isin(*settings.warehouses) & (F.col("inventory_quantity") > 0))
        .groupBy("variant_id", "msa", block.alias("_block"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_days"))
    )
    gated = report.withColumn("_block", block).join(F.broadcast(stocked), keys)
    return gated.where(F.getbit("_days", bit) == 1).select(*report.columns)


def stock_sales_catalog(shop_stock: DataFrame, net_sales: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Daily shop stock with the day's net sales (0 if none) and the market catalog's
    categories; sales on days without a stock row are lost, as in the scorecard."""
    sales = net_sales.select(
        F.col("local_order_date").alias("date"), "schema_src", "variant_id", "sku_sales_quantity"
    )
    with_sales = shop_stock.join(sales, ["date", "schema_src", "variant_id"], "left").withColumn(
        "msa", lookup_code("schema_src", settings.shop_to_market)
    )
    cat = catalog.select(
        F.col("date").alias("_cdate"),
        F.col("variant_id_shopify").alias("_cvariant"),
        F.col("msa").alias("_cmsa"),
        "macro_category",
        "micro_category",
        "target_selection",
        "load_timestamp",
    )
    joined = with_sales.join(
        cat,
        (F.col("date") == F.col("_cdate")) & (F.col("variant_id") == F.col("_cvariant")) & (F.col("msa") == F.col("_cmsa")),
        "left",
    )
    return joined.select(
        "date",
        F.date_sub("date", settings.trailing_days).alias("last_7_days_begin"),
        "day_of_week",
        "msa",
        "variant_id",
        "inventory_quantity",
        zero_if_null("sku_sales_quantity").cast("long").alias("sku_sales_quantity"),
        "macro_category",
        "micro_category",
        F.lower("target_selection").alias("target_selection"),
        "load_timestamp",
    )


def market_scorecard(rows: DataFrame, settings: Settings, multiply_by_repeats: bool = True) -> DataFrame:
    """Add the previous ``trailing_days`` days' net sales per market and variant.

    The value equals summing the matching rows of the previous days once for every
    row sharing this (date, market, variant), which is what a trailing self-join of
    the table gives; ``multiply_by_repeats=False`` drops that factor.  It is NULL
    before the first date with a full window, for a NULL market or variant, and when
    no earlier row exists.  Both windows share one partitioning and one sort.
    """
    keys = ["msa", "variant_id"]
    total = trailing_sum("sku_sales_quantity", keys, "date", settings.trailing_days)
    value = total * same_day_count(keys, "date") if multiply_by_repeats else total
    trailing = (
        F.when(F.col("date") < T.date_literal(settings.first_valid_date), F.lit(None))
        .when(F.col("msa").isNull() | F.col("variant_id").isNull(), F.lit(None))
        .otherwise(value)
        .cast("long")
    )
    return rows.select(*STOCK_SALES_COLUMNS, trailing.alias("last_7_days_sku_sales"))


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Reduce stock_sales_catalog rows to one per (date, market, variant): the row with
    the smallest categories, selection and load time, NULLs last.  An aggregate, so it
    pre-aggregates before its shuffle."""
    order = ["macro_category", "micro_category", "target_selection", "load_timestamp"]
    others = [c for c in rows.columns if c not in order and c not in ("date", "msa", "variant_id")]
    rank = F.struct(
        *[x for c in order for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c))],
        *[F.col(c) for c in others],
    )
    picked = rows.groupBy("date", "msa", "variant_id").agg(F.min(rank).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) if c not in ("date", "msa", "variant_id") else F.col(c) for c in STOCK_SALES_COLUMNS])
