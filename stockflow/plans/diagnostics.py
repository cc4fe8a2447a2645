"""Data-quality and diagnostic views around the reports.

They answer "why is a row missing or odd?" questions: stock the catalog join drops,
sales that never reach the scorecard, conflicting catalog keys, late arrivals,
stale or negative stock series, and per-table quality counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.markets import lookup_code, market_from_location
from stockflow.operators.history import latest_per_group, previous_in_series
from stockflow.plans.inventory import interval_order
from stockflow.settings import Settings
from stockflow.sources.schemas import SCHEMAS


def current_stock_by_location(valid_levels: DataFrame) -> DataFrame:
    """Latest stock of every item at every location, reading update times as true
    instants (UTC).  Ties on time go to the greatest quantity; the result does not
    depend on row order, so late or repeated rows change nothing unless newest."""
    rows = valid_levels.select(
        "location_id", "inventory_item_id", T.utc_from_offset_text("updated_at").alias("updated_utc"), "available", "updated_at"
    )
    return latest_per_group(rows, ["location_id", "inventory_item_id"], ["updated_utc", "available"]).select(
        "location_id", "inventory_item_id", "available", "updated_at", "updated_utc"
    )


def late_arrival_report(valid_levels: DataFrame) -> DataFrame:
    """Rows per update day and shop, how many arrived more than a day late, and the
    worst delay in hours."""
    utc = T.utc_from_offset_text("updated_at")
    lag_seconds = T.seconds_between(utc, "_sdc_received_at")
    rows = valid_levels.where(F.col("_sdc_received_at").isNotNull()).select(
        F.to_date(utc).alias("update_date"), "schema_src", lag_seconds.alias("_lag")
    )
    return rows.groupBy("update_date", "schema_src").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_lag") > 24 * 3600, F.lit(1))).alias("late_rows"),
        (F.max("_lag") / F.lit(3600.0)).alias("max_lag_hours"),
    )


def stockout_days(daily: DataFrame) -> DataFrame:
    """Tracked days and days ending without sellable stock per named location and variant."""
    named = daily.where(F.col("inventory_location").isNotNull() & F.col("variant_id").isNotNull())
    return named.groupBy("inventory_location", "variant_id").agg(
        F.count_distinct("date").alias("days_tracked"),
        F.count_distinct(F.when(F.col("inventory_quantity") <= 0, F.col("date"))).alias("days_out"),
    )


def negative_stock_alerts(daily: DataFrame) -> DataFrame:
    """Days on which a named location shows negative stock of a variant."""
    named = daily.where(F.col("inventory_location").isNotNull())
    return (
        named.groupBy("date", "inventory_location", "variant_id")
        .agg(F.min("inventory_quantity").alias("min_quantity"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("min_quantity") < 0)
    )


def stale_inventory_series(updates: DataFrame, settings: Settings) -> DataFrame:
    """Series whose last update is at least ``stale_days`` days before the run date."""
    named = updates.where(F.col("inventory_location").isNotNull() & F.col("variant_id").isNotNull())
    last = named.groupBy("inventory_location", "variant_id").agg(
        F.max(F.struct("inventory_update_local_timestamp", "inventory_quantity")).alias("_last")
    )
    days_since = F.date_diff(F.to_date(T.as_of_literal(settings.as_of)), F.to_date("_last.inventory_update_local_timestamp"))
    return last.select(
        "inventory_location",
        "variant_id",
        F.col("_last.inventory_update_local_timestamp").alias("last_update"),
        F.col("_last.inventory_quantity").alias("last_quantity"),
        days_since.cast("int").alias("days_since"),
    ).where(F.col("days_since") >= settings.stale_days)


def inventory_update_deltas(updates: DataFrame) -> DataFrame:
    """Change in stock at each update against the previous update of its series."""
    named = updates.where(F.col("inventory_location").isNotNull() & F.col("variant_id").isNotNull())
    with_prev = previous_in_series(
        named,
        keys=["inventory_location", "variant_id"],
        order=interval_order(named),
        value="inventory_quantity",
        out="previous_quantity",
    )
    return with_prev.select(
        "inventory_location",
        "variant_id",
        "inventory_update_local_timestamp",
        "inventory_quantity",
        "previous_quantity",
        (F.col("inventory_quantity") - F.col("previous_quantity")).alias("quantity_change"),
    )


def unmatched_stock_rows(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stock rows the restock report drops because the day's catalog lacks the variant."""
    keys = catalog.select(
        "date", F.col("variant_id_shopify").alias("variant_id"), "msa"
    ).distinct()
    lost = daily.where(F.col("msa").isNotNull()).join(keys, ["date", "variant_id", "msa"], "left_anti")
    return lost.groupBy("date", "msa").agg(
        F.count(F.lit(1)).alias("lost_rows"), F.sum("inventory_quantity").alias("lost_units")
    )


def unmatched_sales(net_sales: DataFrame, shop_stock: DataFrame) -> DataFrame:
    """Net sales with no stock row for their day, shop and variant, per day and shop."""
    stock_keys = shop_stock.select(F.col("date").alias("local_order_date"), "schema_src", "variant_id").distinct()
    lost = net_sales.where(F.col("variant_id").isNotNull()).join(
        stock_keys, ["local_order_date", "schema_src", "variant_id"], "left_anti"
    )
    return lost.groupBy("local_order_date", "schema_src").agg(
        F.count(F.lit(1)).alias("lost_rows"), F.sum("sku_sales_quantity").alias("lost_units")
    )


def market_code_conflicts(locations: DataFrame, settings: Settings) -> DataFrame:
    """Locations whose name-derived market differs from their shop's market."""
    pairs = (
        locations.where(F.col("name").isNotNull() & ~F.col("name").isin(*settings.excluded_locations))
        .select("name", "schema_src")
        .distinct()
    )
    coded = pairs.select(
        "name",
        "schema_src",
        market_from_location("name", settings.location_market_overrides).alias("location_msa"),
        lookup_code("schema_src", settings.shop_to_market).alias("shop_msa"),
    )
    return coded.where(~F.col("location_msa").eqNullSafe(F.col("shop_msa")))


def conflicting_catalog_keys(catalog: DataFrame) -> DataFrame:
    """(date, variant, market) keys held more than once by the daily catalog."""
    return (
        catalog.groupBy("date", "variant_id_shopify", "msa")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct("qty_per_bin", "qty_of_bins")).alias("distinct_plans"),
        )
        .where(F.col("row_count") > 1)
    )


def days_without_catalog_load(calendar: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report days inside the catalog's date range that have no catalog row."""
    catalog_days = catalog.select("date").distinct()
    bounds = catalog_days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return calendar.select("date", "day_of_week").where(F.lit(False))
    inside = calendar.where(F.col("date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    return inside.join(catalog_days, "date", "left_anti").select("date", "day_of_week")


def source_quality_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, distinct-row and NULL-first-column counts per source table.

    Each table is aggregated on the cluster; only one row per table comes back.
    """
    parts = []
    for name, df in tables.items():
        first = SCHEMAS[name].fieldNames()[0] if name in SCHEMAS else df.columns[0]
        totals = df.agg(
            F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(first).isNull(), F.lit(1))).alias("null_first_column")
        ).withColumn("table_name", F.lit(name))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("table_name", F.lit(name))
        parts.append(
            totals.join(distinct, "table_name").select("table_name", "row_count", "distinct_rows", "null_first_column")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
