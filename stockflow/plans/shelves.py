"""What stands on the shelves: availability, moves between locations and the age of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.settings import Settings


def on_shelf_availability(daily: DataFrame, catalog: DataFrame, settings: Settings) -> DataFrame:
    """Share of a market's selling locations that have a catalog variant in stock, per day.

    All selling locations with any stock row of the day count, so a variant that no location
    ever received has an availability of 0.  Warehouses and unnamed locations do not sell.
    """
    selling = daily.where(
        F.col("inventory_location").isNotNull() & F.col("location_id").isNotNull() & ~F.col("inventory_location").isin(*settings.warehouses)
    )
    has_stock = F.coalesce(F.col("inventory_quantity") > 0, F.lit(False))
    shelves = selling.groupBy("date", "msa", "variant_id", "location_id").agg(F.max(has_stock).alias("_in_stock"))
    open_locations = selling.groupBy("date", "msa").agg(F.count_distinct("location_id").alias("locations"))
    listed = shelves.groupBy("date", "msa", "variant_id").agg(
        F.count(F.lit(1)).alias("locations_listed"), F.count_if("_in_stock").alias("locations_in_stock")
    )
    offered = catalog.select("date", "msa", F.col("variant_id_shopify").alias("variant_id")).distinct()
    counted = offered.join(listed, ["date", "msa", "variant_id"], "left").join(open_locations, ["date", "msa"])
    return counted.fillna(0, ["locations_listed", "locations_in_stock"]).select(
        "date", "msa", "variant_id", "locations", "locations_listed", "locations_in_stock",
        (F.col("locations_in_stock") / F.col("locations")).alias("availability"),
    )


def location_transfer_plan(report: DataFrame, settings: Settings) -> DataFrame:
    """Units to move between selling locations of a market, from full shelves to those with gaps.

    The spare units of a day, market and variant are laid end to end, greatest surplus first,
    and so are the needed ones.  Every stretch between two ends, of either row, is one move: it
    belongs to one giver and one taker.  So no giver is paired with every taker, and there are
    fewer moves than locations.

    The gaps are dealt out anew after the report's own join, so that no task has to hold the
    rows of the join and the sorted gaps at once.
    """
    key = ["date", "msa", "variant_id"]
    location = F.trim("inventory_location")
    gaps = (
        report.where(F.col("qty_replenishment").isNotNull() & ~location.isin(*settings.warehouses))
        .groupBy("date", "msa", "variant_id", location.alias("location"))
        .agg(F.max("qty_replenishment").cast("long").alias("gap"))
        .where("gap != 0")
        .repartition(*key)
    )
    gives = F.col("gap") < 0
    units = F.abs("gap")
    side = F.struct("location", units.alias("units"))
    laid_out = Window.partitionBy(*key, gives).orderBy(units.desc(), "location").rowsBetween(Window.unboundedPreceding, 0)
    ends = gaps.select(*key, F.sum(units).over(laid_out).alias("end"), F.when(gives, side).alias("giver"), F.when(~gives, side).alias("taker"))
    # Two stretches may end at the same unit; the second of these rows then moves nothing.
    by_end = Window.partitionBy(*key).orderBy("end", F.col("giver").isNull())
    onward = by_end.rowsBetween(0, Window.unboundedFollowing)
    moves = ends.select(
        *key,
        F.first("giver", ignorenulls=True).over(onward).alias("giver"),
        F.first("taker", ignorenulls=True).over(onward).alias("taker"),
        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"),
    )
    return moves.where(F.col("giver").isNotNull() & F.col("taker").isNotNull() & (F.col("units") > 0)).select(
        *key,
        F.col("giver.location").alias("from_location"),
        F.col("taker.location").alias("to_location"),
        F.col("giver.units").alias("from_spare"),
        F.col("taker.units").alias("to_need"),
        "units",
    )


def stock_age(updates: DataFrame, settings: Settings) -> DataFrame:
    """When the units now on hand at each location arrived, if the oldest sell first.

    Units arrive whenever the stock of a location and variant rises.  The ones on hand are the
    last that arrived.  Negative stock counts as none.

    Time and quantity settle the order of a series: updates that are equal in both bring no
    units between them, whatever their other columns.  So only these columns are shuffled, and they are sorted once.
    """
    columns = ["inventory_location", "variant_id", "inventory_update_local_timestamp", "inventory_quantity"]
    known = updates.select(*columns).dropna()
    in_order = Window.partitionBy("inventory_location", "variant_id").orderBy("inventory_update_local_timestamp", "inventory_quantity")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quantity = F.greatest("inventory_quantity", F.lit(0))
    rises = known.select(
        "inventory_location",
        "variant_id",
        "inventory_update_local_timestamp",
        "inventory_quantity",
        F.greatest(quantity - F.lag(quantity, 1, 0).over(in_order), F.lit(0)).alias("arrived"),
    )
    later = F.sum("arrived").over(whole) - F.sum("arrived").over(so_far)
    left = F.least("arrived", F.last(quantity).over(whole) - later)
    return (
        rises.select("inventory_location", "variant_id", F.to_date("inventory_update_local_timestamp").alias("arrived_on"), left.alias("units"))
        .where("units > 0")
        .groupBy("inventory_location", "variant_id", "arrived_on")
        .agg(F.sum("units").alias("units_left"))
        .withColumn("age_days", F.date_diff(F.to_date(T.as_of_literal(settings.as_of)), "arrived_on"))
    )
