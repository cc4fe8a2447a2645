"""Orders, order lines and refunds netted into daily sales per shop and variant."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.quantities import full_name, zero_if_null
from stockflow.settings import Settings

def order_date(settings: Settings):
    """Order day: UTC creation time moved by the fixed order offset."""
    return T.business_date("created_at", settings.order_offset_hours)


def since_sales_start(orders: DataFrame, settings: Settings) -> DataFrame:
    """Orders dated on or after the sales start.  The bound is also stated on the raw
    creation time so the Parquet scan can skip row groups."""
    raw_bound = _dt.datetime.combine(settings.sales_start, _dt.time()) - _dt.timedelta(hours=settings.order_offset_hours)
    return orders.where(F.col("created_at") >= F.lit(raw_bound.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")).where(
        order_date(settings) >= T.date_literal(settings.sales_start)
    )


def sales_desk_ids(locations: DataFrame, settings: Settings) -> DataFrame:
    """(customer_name, desk_location_id) for the sales-desk customers; one id per name."""
    desk = locations.sparkSession.createDataFrame(
        list(settings.sales_desk_locations.items()), "customer_name string, location_name string"
    )
    ids = locations.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("location_name")).agg(
        F.min("id").alias("desk_location_id")
    )
    return desk.join(ids, "location_name", "inner").select("customer_name", "desk_location_id")


def with_sales_location(orders: DataFrame, locations: DataFrame, settings: Settings) -> DataFrame:
    """Add customer_name and sales_location_id: the desk location for sales-desk
    customers, else the order's own location (NULL stays NULL)."""
    named = orders.withColumn("customer_name", full_name("customer__first_name", "customer__last_name"))
    return named.join(sales_desk_ids(locations, settings), "customer_name", "left").withColumn(
        "sales_location_id", F.coalesce(F.col("desk_location_id"), F.col("location_id"))
    ).drop("desk_location_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines once each, dealt by line id, so that joining refunds needs no further shuffle."""
    rows = lines.where(F.col("variant_id").isNotNull()).select(
        F.col("_sdc_source_key_id").alias("order_id"), "variant_id", F.col("id").alias("line_id"), F.col("quantity").alias("sold")
    )
    return rows.repartition("line_id").distinct()


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Refunds deduplicated on (line, quantity): two equal refunds of a line count once."""
    rows = refunds.select(F.col("line_item_id").alias("line_id"), F.col("quantity").alias("refunded"))
    return rows.repartition("line_id").distinct()


def _live_orders(orders: DataFrame, settings: Settings, extra_columns=()) -> DataFrame:
    """Uncancelled order versions since the sales start, once each, dealt by order id."""
    rows = since_sales_start(orders, settings).where(F.col("cancelled_at").isNull())
    rows = rows.select(order_date(settings).alias("local_order_date"), F.col("id").alias("order_id"), "schema_src", *extra_columns)
    return rows.repartition("order_id").distinct()


def sales_lines(orders: DataFrame, lines: DataFrame, refunds: DataFrame, settings: Settings, extra_order_columns=()) -> DataFrame:
    """Sold and refunded units per joined line of uncancelled orders since the sales start.

    An order stored before and after cancelling still counts through its uncancelled version.
    An order without usable lines gives one row with a NULL variant and zero units;
    a line refunded twice with different quantities appears twice.  Order lines are shuffled
    twice: by line id for the refunds and by order id for the orders.
    """
    # Refunds join lines first: orders without lines have no line id to join on.
    sold = distinct_lines(lines).join(distinct_refunds(refunds), "line_id", "left")
    joined = _live_orders(orders, settings, extra_order_columns).join(sold, "order_id", "left")
    return joined.select(
        "local_order_date",
        "schema_src",
        F.lit(False).alias("is_cancelled"),
        "variant_id",
        zero_if_null("sold").cast("long").alias("sales_quantity"),
        zero_if_null("refunded").cast("long").alias("refund_quantity"),
        *extra_order_columns,
    )


def daily_net_sales(lines: DataFrame) -> DataFrame:
    """Units sold minus units refunded per order day, shop and variant."""
    return lines.groupBy("schema_src", "local_order_date", "variant_id").agg(
        (F.sum("sales_quantity") - F.sum("refund_quantity")).alias("sku_sales_quantity")
    ).select("local_order_date", "schema_src", "variant_id", "sku_sales_quantity")


def refunded_per_line(refunds: DataFrame) -> DataFrame:
    """Units refunded per order line; a refund line id counts once, with its greatest quantity."""
    per_refund_line = refunds.groupBy(F.col("line_item_id").alias("line_id"), "id").agg(F.max("quantity").alias("q"))
    return per_refund_line.groupBy("line_id").agg(F.sum("q").alias("refunded"))


def daily_net_sales_refunds_first(orders: DataFrame, lines: DataFrame, refunds: DataFrame, settings: Settings) -> DataFrame:
    """Net units with each line's refunds summed before the join.

    A refund line id counts once (its greatest quantity), so two refunds of one line
    neither repeat the line's sale nor collapse when they are equal.
    """
    per_line = refunded_per_line(refunds)
    sold = distinct_lines(lines).join(per_line, "line_id", "left")
    joined = _live_orders(orders, settings).join(sold, "order_id", "left")
    return (
        joined.groupBy("schema_src", "local_order_date", "variant_id")
        .agg((F.sum(zero_if_null("sold")) - F.sum(zero_if_null("refunded"))).cast("long").alias("sku_sales_quantity"))
        .select("local_order_date", "schema_src", "variant_id", "sku_sales_quantity")
    )


def daily_sales_value(orders: DataFrame, lines: DataFrame, refunds: DataFrame, settings: Settings) -> DataFrame:
    """Orders, sales value and refunded value per order day and shop.

    Uncancelled orders without lines count as orders of no value.  Rows that were sent
    again change nothing.  A line without a quantity or price is worth nothing.
    """
    o = since_sales_start(orders, settings).where(F.col("cancelled_at").isNull())
    o = o.select(order_date(settings).alias("local_order_date"), "id", "schema_src").distinct()
    sold = lines.where(F.col("variant_id").isNotNull())
    sold = sold.select(F.col("_sdc_source_key_id").alias("id"), F.col("id").alias("line_id"), "variant_id", "quantity", "price").distinct()
    value = lambda units: F.sum(F.coalesce(F.col(units) * F.col("price"), F.lit(0.0)))
    per_order = sold.join(refunded_per_line(refunds), "line_id", "left").groupBy("id").agg(value("quantity").alias("sold"), value("refunded").alias("back"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (
        o.join(per_order, "id", "left")
        .groupBy("local_order_date", "schema_src")
        .agg(F.count_distinct("id").alias("orders"), total("sold").alias("sales_value"), total("back").alias("refund_value"))
    )
