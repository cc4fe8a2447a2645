"""Streaming jobs over the change log, orders, lines and refunds.

Each job keeps its state current while rows arrive in any order and returns the table that
the state stands for.  See :mod:`.common` for how the state is kept and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.operators.history import previous_in_series
from stockflow.plans import diagnostics as D
from stockflow.plans import inventory as I
from stockflow.plans import sales as S
from stockflow.plans.catalog import daily_catalog
from stockflow.plans.stockouts import restock_needs
from stockflow.settings import DEFAULT_SETTINGS, Settings
from stockflow.sources.sinks import publish, read_published
from stockflow.sources.tables import Sources
from stockflow.streaming.common import append_rows, collect_distinct, read_state, stream_source, update_state

CURRENT_STOCK = "location_id bigint, inventory_item_id bigint, available bigint, updated_at string, updated_utc timestamp_ntz"
STOCK_LEVELS = "location_id bigint, inventory_item_id bigint, updated_utc timestamp_ntz, available bigint"

# Columns of the sales tables that net sales depend on.
SALES_COLUMNS = {
    "shop_orders": "id bigint, created_at timestamp_ntz, cancelled_at timestamp_ntz, schema_src string",
    "order_line_items": "_sdc_source_key_id bigint, id bigint, variant_id bigint, quantity bigint",
    "refund_line_items": "line_item_id bigint, quantity bigint",
}


def _path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _checkpoint(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{name}"


# --- current stock -------------------------------------------------------------------


def streaming_current_stock(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the latest stock per (location, item) from the change log stream.

    The state holds the newest row of every key.  Malformed rows go to a quarantine table.
    """
    levels = stream_source(spark, _path(source_dir, "inventory_levels"), "inventory_levels", max_files_per_trigger)
    valid, rejected = I.validate_inventory_levels(levels)
    append_rows(rejected, f"{root.rstrip('/')}/quarantine/inventory_levels", _checkpoint(root, "rejected_levels"))
    update_state(D.current_stock_by_location(valid), _checkpoint(root, "current_stock"))
    return read_state(spark, _checkpoint(root, "current_stock"), CURRENT_STOCK, "max.*")


def streaming_restock_needs(
    spark: SparkSession, source_dir: str, root: str, settings: Settings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the table of units that selling locations lack, from the change log stream.

    The stream maintains the current stock; the needs follow from it and are published as a
    whole, so a stop leaves the last complete table.
    """
    stock = streaming_current_stock(spark, source_dir, root, max_files_per_trigger)
    s = Sources(spark, source_dir)
    publish(restock_needs(stock, s.product_variants, s.locations, daily_catalog(s.catalog_loads, settings), settings), root, "restock_needs")
    return read_published(spark, root, "restock_needs")


# --- low stock alerts ----------------------------------------------------------------


def stock_levels(valid_levels: DataFrame) -> DataFrame:
    """What alerts depend on: the time and quantity of every change of a (location, item) series."""
    return valid_levels.select(
        "location_id", "inventory_item_id", T.utc_from_offset_text("updated_at").alias("updated_utc"), "available"
    )


def low_stock_alerts(levels: DataFrame, threshold: int) -> DataFrame:
    """Rows of :func:`stock_levels` where a series falls to ``threshold`` or below from above
    it (or from nothing or an unknown quantity), in true update-time order."""
    with_prev = previous_in_series(
        levels.distinct(),
        keys=["location_id", "inventory_item_id"],
        order=["updated_utc", "available"],
        value="available",
        out="_prev",
        segment=T.hour_number("updated_utc"),
    )
    # no preceding row and a preceding row without a quantity both leave _prev NULL
    at_or_below = F.col("available").isNotNull() & (F.col("available") <= F.lit(threshold))
    crossed = F.col("_prev").isNull() | (F.col("_prev") > F.lit(threshold))
    return with_prev.where(at_or_below & crossed).select("location_id", "inventory_item_id", "updated_utc", "available")


def streaming_low_stock_alerts(
    spark: SparkSession, source_dir: str, root: str, threshold: int = 0, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the alert table current from the change log stream.

    A late row can add or remove the alerts around it, so the state holds every level once, and
    the alerts follow from it.  They are published as a whole at the end of a run.
    """
    name = "low_stock_alerts"
    levels = stream_source(spark, _path(source_dir, "inventory_levels"), "inventory_levels", max_files_per_trigger)
    valid, _ = I.validate_inventory_levels(levels)
    collect_distinct(stock_levels(valid), _checkpoint(root, name))
    publish(low_stock_alerts(read_state(spark, _checkpoint(root, name), STOCK_LEVELS), threshold), root, name)
    return read_published(spark, root, name)


# --- orders, lines and refunds -------------------------------------------------------


def streaming_daily_net_sales(
    spark: SparkSession, source_dir: str, root: str, settings: Settings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain net units per order day, shop and variant from three streams.

    Orders, lines and refunds arrive independently, a line before its order or a refund long
    after its line.  Each stream keeps its distinct rows in a state of its own, and the totals
    follow from the three with the rules of the batch report, so later rows revise them.
    """
    name, kept = "daily_net_sales", {}
    for table, schema in SALES_COLUMNS.items():
        checkpoint = _checkpoint(root, f"{name}/{table}")
        rows = stream_source(spark, _path(source_dir, table), table, max_files_per_trigger)
        columns = spark.createDataFrame([], schema).columns
        collect_distinct(rows.select(*columns), checkpoint)
        kept[table] = read_state(spark, checkpoint, schema)
    publish(S.daily_net_sales(S.sales_lines(*kept.values(), settings)), root, name)
    return read_published(spark, root, name)


def orders_by_state(orders: DataFrame, settings: Settings) -> DataFrame:
    """Whether each order of a shop and order day has a cancelled version."""
    return (
        S.since_sales_start(orders, settings)
        .select("schema_src", S.order_date(settings).alias("local_order_date"), "id", F.col("cancelled_at").isNotNull().alias("cancelled"))
        .groupBy("schema_src", "local_order_date", "id")
        .agg(F.max("cancelled").alias("cancelled"))
    )


def live_order_counts(orders: DataFrame) -> DataFrame:
    """Orders of :func:`orders_by_state` without a cancelled version, per shop and order day."""
    live = F.count(F.when(~F.col("cancelled"), F.lit(1)))
    return orders.groupBy("schema_src", "local_order_date").agg(live.alias("live_orders"))


def streaming_shop_order_counts(
    spark: SparkSession, source_dir: str, root: str, settings: Settings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain live (uncancelled) order counts per shop and order day.

    The state tells of every order whether a cancelled version has arrived, which takes the
    order back out of the count.
    """
    checkpoint = _checkpoint(root, "shop_order_counts")
    orders = stream_source(spark, _path(source_dir, "shop_orders"), "shop_orders", max_files_per_trigger)
    update_state(orders_by_state(orders, settings), checkpoint)
    state = read_state(spark, checkpoint, "schema_src string, local_order_date date, id bigint, max boolean", "max")
    return live_order_counts(state.withColumnRenamed("max", "cancelled"))
