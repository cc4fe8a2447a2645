"""Order-level views: credited selling locations, daily order counts, trailing order
counts, sales without a location, and the current state of replicated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.operators.history import calendar_bounds, latest_per_group
from stockflow.operators.rolling import trailing_sum
from stockflow.plans.reports import SCORECARD_COLUMNS
from stockflow.plans.sales import sales_lines, with_sales_location
from stockflow.settings import Settings

ORDER_COUNT_COLUMNS = ["local_order_date", "last_7_day_begin_date", "sales_location_id", "count_of_orders"]


def reassigned_order_locations(orders: DataFrame, locations: DataFrame, settings: Settings) -> DataFrame:
    """Every order row with the location it is credited to; rows with none are dropped."""
    located = with_sales_location(orders, locations, settings).where(F.col("sales_location_id").isNotNull())
    return located.select(
        F.col("id").alias("order_id"), "created_at", "customer_name", "location_id", "sales_location_id"
    )


def daily_order_counts(orders: DataFrame, locations: DataFrame, settings: Settings) -> DataFrame:
    """Order rows per US/Eastern calendar day and credited location (no deduplication)."""
    located = with_sales_location(orders, locations, settings).where(F.col("sales_location_id").isNotNull())
    day = F.to_date(T.to_zone("created_at", settings.report_timezone))
    counts = located.groupBy(day.alias("local_order_date"), "sales_location_id").agg(F.count(F.lit(1)).alias("count_of_orders"))
    return counts.select(
        "local_order_date",
        F.date_sub("local_order_date", settings.trailing_days).alias("last_7_day_begin_date"),
        "sales_location_id",
        "count_of_orders",
    )


def trailing_order_counts(counts: DataFrame, settings: Settings) -> DataFrame:
    """Orders per location over the eight days ending on each order day (day included)."""
    return counts.select(
        "local_order_date",
        "sales_location_id",
        trailing_sum("count_of_orders", ["sales_location_id"], "local_order_date", settings.trailing_days, include_today=True).alias(
            "last_7_day_sales"
        ),
    )


def sorted_daily_order_counts(counts: DataFrame) -> DataFrame:
    """Daily order counts in ascending order of day, window start and location, NULLs last."""
    return counts.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER_COUNT_COLUMNS[:3]])


def located_sales_lines(orders: DataFrame, lines: DataFrame, refunds: DataFrame, locations: DataFrame, settings: Settings) -> DataFrame:
    """Sales lines of uncancelled orders with the credited selling location (NULL kept)."""
    located = with_sales_location(orders, locations, settings)
    return sales_lines(located, lines, refunds, settings, extra_order_columns=["sales_location_id"])


def unattributed_net_sales(located_lines: DataFrame) -> DataFrame:
    """Net units per order day and variant of uncancelled orders without a selling location."""
    return (
        located_lines.where(F.col("sales_location_id").isNull())
        .groupBy("local_order_date", "variant_id")
        .agg((F.sum("sales_quantity") - F.sum("refund_quantity")).alias("sku_sales_quantity"))
    )


def date_variant_grid(calendar: DataFrame, unattributed: DataFrame) -> DataFrame:
    """Every report day with every variant that had unattributed sales inside the
    calendar's range; one NULL-variant row per day when there is none.

    Each variant carries the calendar's day sequence, which is exploded and matched to
    the calendar by equality, so no join without keys is planned.
    """
    lo, hi = calendar_bounds(calendar)
    days = calendar.select("date").distinct()
    if lo is None:
        return days.select("date", F.lit(None).cast("long").alias("variant_id"))
    variants = unattributed.where(F.col("local_order_date").between(F.lit(lo), F.lit(hi))).select("variant_id").distinct()
    if variants.limit(1).count() == 0:
        return days.select("date", F.lit(None).cast("long").alias("variant_id"))
    grid = variants.select("variant_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    return grid.join(F.broadcast(days), "date", "inner").select("date", "variant_id")


def scorecard_with_unattributed(
    scorecard: DataFrame,
    grid: DataFrame,
    unattributed: DataFrame,
    settings: Settings,
    location_code: str = "MIA-blanks",
    market: str = "Miami",
) -> DataFrame:
    """The scorecard plus rows without stock for sales that have no selling location.

    The added rows stand under a placeholder location and market.  They carry the day's
    unattributed net units (0 when none) and the sum of the trailing days before, so that
    these sales can be restocked too.  Scorecard rows carry a NULL location code.
    """
    sales = unattributed.select(F.col("local_order_date").alias("date"), "variant_id", "sku_sales_quantity")
    units = F.coalesce(F.col("sku_sales_quantity"), F.lit(0)).cast("long")
    added = grid.join(sales, ["date", "variant_id"], "left").withColumn("sku_sales_quantity", units)
    days_before = Window.partitionBy("variant_id").orderBy(F.unix_date("date")).rangeBetween(-settings.trailing_days, -1)
    counts = F.col("variant_id").isNotNull() & (F.col("date") >= T.date_literal(settings.first_valid_date))
    filled = {
        "last_7_days_begin": F.date_sub("date", settings.trailing_days),
        "day_of_week": T.weekday_name("date"),
        "location_code": F.lit(location_code),
        "msa": F.lit(market),
        "last_7_days_sku_sales": F.when(counts, F.sum("sku_sales_quantity").over(days_before)),
    }
    base = scorecard.select(*SCORECARD_COLUMNS, F.lit(None).cast("string").alias("location_code"))
    place = SCORECARD_COLUMNS.index("msa")
    base = base.select(*SCORECARD_COLUMNS[:place], "location_code", *SCORECARD_COLUMNS[place:])
    return base.unionByName(added.withColumns(filled), allowMissingColumns=True)


def current_order_state(orders: DataFrame) -> DataFrame:
    """One row per order id: the newest replicated version; among equal versions one
    with a cancel time, then the greatest financial status.  Being an aggregate of an
    associative ``max``, merging batches in any order, or twice, gives the same table."""
    ranked = orders.withColumn("_cancelled", F.col("cancelled_at").isNotNull())
    latest = latest_per_group(ranked, ["id"], ["_sdc_batched_at", "_cancelled", "financial_status"])
    return latest.select(*orders.columns)
