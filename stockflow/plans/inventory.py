"""Stock history: from the raw change log to daily stock per location and variant.

    inventory_levels ─► validated change log ─► corrected daily updates ─► validity
    intervals ─► daily inventory ─► daily shop stock
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.markets import market_from_location
from stockflow.operators.history import calendar_bounds, expand_to_days, latest_per_group, next_in_series
from stockflow.settings import Settings

UPDATE_COLUMNS = [
    "inventory_update_utc_timestamp",
    "inventory_update_local_timestamp",
    "inventory_location",
    "location_id",
    "variant_id",
    "sku_id",
    "product_type",
    "product_title",
    "inventory_quantity",
    "current_inventory_indicator",
    "schema_src",
]

# Long texts that only the stock history and the daily inventory themselves show.  The
# stages below also take updates without them.
PRODUCT_TEXT = ["product_type", "product_title"]


# The raw update time of the row that holds a day; kept only where stock is carried on later.
UPDATE_TEXT = "inventory_update_utc_timestamp"


def _product_text(df: DataFrame) -> list[str]:
    return [c for c in PRODUCT_TEXT if c in df.columns]


def local_time(valid_text: str) -> Column:
    return F.timestamp_add("HOUR", T.offset_hours(valid_text), T.wall_clock(valid_text))


def update_day(valid_text: str) -> Column:
    """The calendar day that an update time names, in its own offset."""
    return F.to_date(F.substring(valid_text, 1, 10))


def validate_inventory_levels(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw change log into parsed valid rows and rejected rows.

    A valid ``updated_at`` is ``yyyy-MM-ddTHH:mm:ss±HH:mm`` with a real date and time.
    Valid rows gain ``offset_hours``, ``update_local_timestamp`` (first 19 characters
    plus the offset hours) and ``update_day`` (date of the first 10 characters).
    Rejected rows keep their original columns.  Together they are the input.
    """
    ok = T.valid_offset_text("updated_at")
    valid = levels.where(ok).select(
        *levels.columns,
        T.offset_hours("updated_at").alias("offset_hours"),
        local_time("updated_at").alias("update_local_timestamp"),
        update_day("updated_at").alias("update_day"),
    )
    rejected = levels.where(~ok)
    return valid, rejected


def variant_lookup(variants: DataFrame) -> DataFrame:
    """Distinct (product, variant, stock item, sku) rows of the variant table."""
    return variants.select(
        F.col("_sdc_source_key_id").alias("product_id"),
        F.col("id").alias("variant_id"),
        "inventory_item_id",
        F.col("sku").alias("sku_id"),
    ).distinct()


def product_lookup(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("product_id"), "product_type", F.col("title").alias("product_title")
    ).distinct()


def location_lookup(locations: DataFrame, settings: Settings) -> DataFrame:
    """Distinct (id, name) of named locations that are not excluded."""
    return (
        locations.where(F.col("name").isNotNull() & ~F.col("name").isin(*settings.excluded_locations))
        .select(F.col("id").alias("location_id"), F.col("name").alias("inventory_location"))
        .distinct()
    )


def corrected_inventory_updates(
    valid_levels: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    wrong_records: DataFrame,
    backfill: DataFrame,
    settings: Settings,
    drop_unmatched_locations: bool = False,
) -> DataFrame:
    """Last update per item, location and UTC day, named from the lookups, with the
    listed wrong updates removed and the backfill rows appended.

    Lookups are left joins: a row of an excluded or unknown location keeps a NULL
    name, a row of an unknown item a NULL variant, and repeated lookup rows multiply.
    ``drop_unmatched_locations`` removes the NULL-name rows at the end.  Lookups and the list
    of wrong updates are broadcast: they are small beside the change log, which is then
    shuffled once, whatever their size.
    """
    daily_last = latest_per_group(
        valid_levels.select(
            "inventory_item_id", "location_id", "update_day", "updated_at", "available", "current_indicator", "schema_src"
        ),
        keys=["inventory_item_id", "location_id", "update_day"],
        order=["updated_at", "available"],
    )
    named = (
        daily_last.join(F.broadcast(variant_lookup(variants)), "inventory_item_id", "left")
        .join(F.broadcast(product_lookup(products)), "product_id", "left")
        .join(F.broadcast(location_lookup(locations, settings)), "location_id", "left")
        .select(
            F.col("updated_at").alias("inventory_update_utc_timestamp"),
            local_time("updated_at").alias("inventory_update_local_timestamp"),
            "inventory_location",
            "location_id",
            "variant_id",
            "sku_id",
            "product_type",
            "product_title",
            F.col("available").alias("inventory_quantity"),
            F.col("current_indicator").alias("current_inventory_indicator"),
            "schema_src",
        )
    )
    bad_keys = ["inventory_location", "variant_id", "inventory_update_utc_timestamp"]
    wrong = wrong_records.select(*bad_keys).where(
        F.col("inventory_location").isNotNull()
        & F.col("variant_id").isNotNull()
        & F.col("inventory_update_utc_timestamp").isNotNull()
    ).distinct()
    kept = named.join(F.broadcast(wrong), bad_keys, "left_anti").select(*UPDATE_COLUMNS)
    fixes = backfill.select(*[F.col(c).cast(named.schema[c].dataType) for c in UPDATE_COLUMNS])
    updates = kept.unionByName(fixes)
    if drop_unmatched_locations:
        updates = updates.where(F.col("inventory_location").isNotNull())
    return updates


def interval_order(updates: DataFrame) -> list[str]:
    """Order of updates inside one (location name, variant) series: time, then quantity,
    location and shop; the remaining columns only make full ties deterministic.  Product
    text comes last, so updates without it are ordered the same way."""
    return [
        "inventory_update_local_timestamp",
        "inventory_quantity",
        "location_id",
        "schema_src",
        "inventory_update_utc_timestamp",
        "sku_id",
        "current_inventory_indicator",
        *_product_text(updates),
    ]


def _with_next_update(updates: DataFrame, segment: Column | None = None) -> DataFrame:
    return next_in_series(
        updates,
        keys=["inventory_location", "variant_id"],
        order=interval_order(updates),
        value="inventory_update_local_timestamp",
        out="_next_ts",
        segment=segment,
    )


def is_named() -> Column:
    """Updates of a known location and variant, the only ones that a location report can show."""
    return F.col("inventory_location").isNotNull() & F.col("variant_id").isNotNull()


def inventory_validity_intervals(
    updates: DataFrame, settings: Settings, with_update_text: bool = False, named_only: bool = False
) -> DataFrame:
    """Each update holds until the next update of its (location name, variant).

    An update followed by another ends at that update's time, and its last full day is
    the day before.  The newest update stays open until the run time, moved by the
    update's own offset hours, and includes that day.  End dates may precede start
    dates when two updates fall on one local day; expansion drops those.
    ``with_update_text`` keeps the raw update time, which tells the offset of an open interval.
    ``named_only`` leaves out updates without a location name or variant; the rest is then read once.
    """
    # A named series has about one row per day.  Updates without a name or variant all
    # share a few series, which are cut into days; rows without a time come first.
    # All locations of a variant stay together, so sums over locations shuffle few rows later.
    with_next = _with_next_update(updates.where(is_named()).repartition("variant_id"))
    if not named_only:
        day = F.coalesce(F.to_date("inventory_update_local_timestamp"), T.date_literal(_dt.date.min))
        with_next = with_next.unionByName(_with_next_update(updates.where(~is_named()), day))
    open_end = F.timestamp_add("HOUR", T.offset_hours("inventory_update_utc_timestamp"), T.as_of_literal(settings.as_of))
    return with_next.select(
        "inventory_location",
        "location_id",
        "inventory_update_local_timestamp",
        "variant_id",
        "sku_id",
        *_product_text(updates),
        "inventory_quantity",
        F.col("inventory_update_local_timestamp").alias("start_timestamp"),
        F.coalesce(F.col("_next_ts"), open_end).alias("end_timestamp"),
        F.to_date("inventory_update_local_timestamp").alias("start_date"),
        F.when(F.col("_next_ts").isNotNull(), F.date_sub(F.to_date("_next_ts"), 1))
        .otherwise(F.to_date(open_end))
        .alias("end_date"),
        "current_inventory_indicator",
        "schema_src",
        *([UPDATE_TEXT] if with_update_text else []),
    )


def report_calendar(calendar_dates: DataFrame, settings: Settings) -> DataFrame:
    """Report days: calendar days from the start date, moved forward by the shift.

    The weekday number belongs to the source day, the weekday name to the report day.
    """
    source_day = F.col("date")
    return calendar_dates.where(source_day >= T.date_literal(settings.calendar_start)).select(
        F.date_add(source_day, settings.calendar_shift_days).alias("date"),
        T.weekday_number(source_day).cast("int").alias("day_of_week_num"),
        T.weekday_name(F.date_add(source_day, settings.calendar_shift_days)).alias("day_of_week"),
    )


def daily_inventory(intervals: DataFrame, calendar: DataFrame, settings: Settings) -> DataFrame:
    """Stock per report day, location and variant, with the location's market code."""
    days = expand_to_days(intervals, calendar.select("date", "day_of_week"))
    return days.select(
        "date",
        "day_of_week",
        "inventory_location",
        market_from_location("inventory_location", settings.location_market_overrides).alias("msa"),
        "location_id",
        "variant_id",
        "sku_id",
        *_product_text(intervals),
        "inventory_quantity",
        "current_inventory_indicator",
        "schema_src",
        *(c for c in [UPDATE_TEXT] if c in intervals.columns),
    )


def daily_shop_stock(daily: DataFrame) -> DataFrame:
    """Total stock per day, shop and variant over all locations, unnamed ones included.

    The weekday is added afterwards: the rows are then already partitioned by the keys
    on which the day's sales are joined.
    """
    totals = daily.groupBy("date", "schema_src", "variant_id").agg(F.sum("inventory_quantity").alias("inventory_quantity"))
    return totals.select("date", T.weekday_name("date").alias("day_of_week"), "schema_src", "variant_id", "inventory_quantity")


def shop_stock_from_intervals(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """The rows of :func:`daily_shop_stock`, without a row per day and location on the way.

    Each interval adds its stock to a shop on its first day and takes it back after its last.
    These changes are summed per shop, variant and day, a running sum gives the stock from one
    change to the next, and only then is it written out by day.  So a history with few updates
    shuffles few rows.  As in a plain sum, intervals without a quantity add a row but no units.
    """
    first_day, last_day = calendar_bounds(calendar)
    if first_day is None:
        first_day, last_day = _dt.date(1970, 1, 2), _dt.date(1970, 1, 1)  # no day at all
    begin, end = F.greatest("start_date", F.lit(first_day)), F.least("end_date", F.lit(last_day))
    known = F.col("inventory_quantity").isNotNull().cast("long")
    units = F.coalesce("inventory_quantity", F.lit(0))
    change = lambda day, sign: F.struct(day.alias("day"), (sign * units).alias("units"), (sign * known).alias("known"), F.lit(sign).cast("long").alias("held"))
    held = intervals.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")) & (begin <= end))
    changes = held.select("schema_src", "variant_id", F.inline(F.array(change(begin, 1), change(F.date_add(end, 1), -1))))
    per_day = changes.groupBy("schema_src", "variant_id", "day").agg(*(F.sum(c).alias(c) for c in ("units", "known", "held")))
    series = Window.partitionBy("schema_src", "variant_id").orderBy("day")
    levels = per_day.select(
        "schema_src", "variant_id", "day", F.date_sub(F.lead("day").over(series), 1).alias("until"), *(F.sum(c).over(series).alias(c) for c in ("units", "known", "held"))
    ).where(F.col("held") > 0)
    return expand_to_days(levels, calendar.select("date"), "day", "until").select(
        "date", T.weekday_name("date").alias("day_of_week"), "schema_src", "variant_id", F.when(F.col("known") > 0, F.col("units")).alias("inventory_quantity")
    )


def compact_inventory_intervals(intervals: DataFrame) -> DataFrame:
    """Merge day ranges of one (location, variant) holding the same quantity whenever
    they overlap or touch, giving the shortest history that covers the same days.

    Ranges are sorted by start; a new run begins where a range starts more than one
    day after every earlier range of the same quantity ended (running maximum).
    """
    keys = ["inventory_location", "variant_id", "inventory_quantity"]
    ranges = intervals.where(
        F.col("inventory_location").isNotNull()
        & F.col("variant_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    ).select(*keys, "start_date", "end_date")
    ordered = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    reach = F.max("end_date").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn(
        "_new", F.when(reach.isNull() | (F.col("start_date") > F.date_add(reach, 1)), F.lit(1)).otherwise(F.lit(0))
    )
    runs = starts.withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min("start_date").alias("from_date"), F.max("end_date").alias("to_date")).drop("_run")
