"""The market catalog: which variants each market carries on each day, with shelf plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.functions.markets import recode, split_markets
from stockflow.functions.quantities import sentinel_to_null
from stockflow.settings import Settings


def last_loads(catalog_loads: DataFrame) -> DataFrame:
    """The last load time of every UTC day that has loads (one row per day)."""
    return catalog_loads.groupBy(F.to_date("load_date").alias("_day")).agg(F.max("load_date").alias("load_date")).select(
        "load_date"
    )


def _last_load_rows(catalog_loads: DataFrame, settings: Settings, wanted: Column) -> DataFrame:
    """The ``wanted`` rows of every UTC day's last load, cleaned, one for each market code."""
    latest = catalog_loads.join(F.broadcast(last_loads(catalog_loads)), "load_date", "left_semi")
    cleaned = latest.where(wanted & F.col("msa").isNotNull()).select(
        T.to_zone("load_date", settings.report_timezone).alias("load_timestamp"),
        F.to_date("load_date").alias("date"),
        "variant_id_shopify",
        "product_name",
        sentinel_to_null("macro_category", settings.null_category).alias("macro_category"),
        sentinel_to_null("micro_category", settings.null_category).alias("micro_category"),
        "target_selection",
        "qty_per_bin",
        "qty_of_bins",
        F.explode(split_markets(recode("msa", settings.city_to_market), settings.market_splits)).alias("msa"),
    )
    return cleaned.distinct()


def _names_a_variant(settings: Settings) -> Column:
    return F.col("variant_id_shopify").isNotNull() & (F.col("variant_id_shopify") != F.lit(settings.placeholder_variant))


def daily_catalog(catalog_loads: DataFrame, settings: Settings) -> DataFrame:
    """Each UTC day's catalog: every row of that day's last load, cleaned and mapped.

    The last load is chosen over the whole table before any filter, so a variant
    missing from it is missing that day.  The last loads are one row per day, so they are
    broadcast, and rows of replaced loads go before anything is shuffled.  Market text is mapped to codes, a combined
    market becomes one row per code, and identical rows collapse.  Conflicting rows for
    one (date, variant, market) all stay.
    """
    return _last_load_rows(catalog_loads, settings, _names_a_variant(settings))


def rows_without_variant(catalog_loads: DataFrame, settings: Settings) -> DataFrame:
    """The rows that :func:`daily_catalog` leaves out only because they name no variant."""
    nameless = _last_load_rows(catalog_loads, settings, ~_names_a_variant(settings))
    return nameless.drop("variant_id_shopify").distinct()


def repaired_catalog_rows(nameless: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows without a variant id, with the variant that they stand for.

    Candidates are the variants that the market's catalog has under the row's product name on
    any day, but not on the row's own day.  A single candidate is the variant; with none or
    several it stays open.

    Candidates are counted, not listed: those of the name less those already in the day's
    catalog.  The exclusive or of the ids of both sets is then the id of a single one left
    over.  So a name that many variants share is never paired with all of its days.
    """
    tally = lambda ids, n: (F.count(F.lit(1)).alias(n), F.bit_xor("variant_id_shopify").alias(ids))
    names = catalog.where(F.col("product_name").isNotNull()).select("msa", "product_name", "variant_id_shopify").distinct()
    of_name = names.groupBy("msa", "product_name").agg(*tally("_ids", "_n"))
    day_and_name = ["date", "msa", "product_name"]
    carried = catalog.select("date", "msa", "variant_id_shopify").distinct().join(names, ["msa", "variant_id_shopify"])
    on_the_day = carried.join(nameless.select(*day_and_name), day_and_name, "left_semi").groupBy(*day_and_name).agg(*tally("_day_ids", "_day_n"))
    counted = nameless.join(of_name, ["msa", "product_name"], "left").join(on_the_day, day_and_name, "left")
    zero = F.lit(0).cast("long")
    candidates = F.coalesce("_n", zero) - F.coalesce("_day_n", zero)
    left_over = F.col("_ids").bitwiseXOR(F.coalesce("_day_ids", zero))
    return counted.withColumn("variant_id_shopify", F.when(candidates == 1, left_over)).select(*catalog.columns, candidates.alias("candidates"))


def catalog_attribute_changes(catalog: DataFrame) -> DataFrame:
    """Days on which a variant's set of shelf plans in a market differs from its
    previous catalog day.  The per-key window runs over one row per catalog day."""
    plans = catalog.groupBy("variant_id_shopify", "msa", "date").agg(
        F.array_sort(F.collect_set(F.struct("qty_per_bin", "qty_of_bins"))).alias("_plans")
    )
    w = Window.partitionBy("variant_id_shopify", "msa").orderBy("date")
    return (
        plans.select(
            "variant_id_shopify",
            "msa",
            "date",
            F.lag("date").over(w).alias("previous_date"),
            F.lag("_plans").over(w).alias("_previous_plans"),
            F.size("_plans").cast("long").alias("plan_count"),
            "_plans",
        )
        .where(F.col("previous_date").isNotNull() & (F.col("_plans") != F.col("_previous_plans")))
        .select("variant_id_shopify", "msa", "date", "previous_date", "plan_count")
    )


ATTRIBUTE_COLUMNS = ["product_name", "macro_category", "micro_category", "target_selection", "qty_per_bin", "qty_of_bins"]


def catalog_history_intervals(catalog: DataFrame) -> DataFrame:
    """Type-2 history per variant and market: each attribute version with the first and
    last catalog day of every unbroken run in which it held.

    Catalog days are numbered once (a small table); a run is a stretch of
    consecutive numbers, found with the gaps-and-islands trick: the day number minus
    the row number is constant inside a run.
    """
    days = catalog.select("date").distinct()
    numbered = days.withColumn("_day_no", F.dense_rank().over(Window.orderBy("date")))
    keyed = ["variant_id_shopify", "msa", *ATTRIBUTE_COLUMNS]
    held = catalog.select(*keyed, "date").distinct().join(numbered, "date", "inner")
    w = Window.partitionBy(*keyed).orderBy("_day_no")
    runs = held.withColumn("_run", F.col("_day_no") - F.row_number().over(w))
    return runs.groupBy(*keyed, "_run").agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to")).drop("_run")


def merge_catalog_history(stored: DataFrame, catalog: DataFrame, last_stored_day) -> DataFrame:
    """Extend a stored catalog history with the catalog days after ``last_stored_day``.

    Runs of the new days are found as in :func:`catalog_history_intervals`.  A run
    that starts on the first new catalog day continues the stored version of the same
    variant, market and attributes that was still open (ending on the last stored
    day): that version's ``valid_to`` moves forward.  Every other stored version stays
    closed as it was, and every other new run opens a new version.  Only the new days
    are read from the catalog.
    """
    keyed = ["variant_id_shopify", "msa", *ATTRIBUTE_COLUMNS]
    fresh = catalog.where(F.col("date") > F.lit(last_stored_day))
    first_new_day = fresh.agg(F.min("date")).first()[0]
    if first_new_day is None:
        return stored
    key = F.struct(*keyed)  # struct equality treats NULL attributes as equal
    runs = catalog_history_intervals(fresh).withColumn("_k", key)
    old = stored.withColumn("_k", key)
    open_versions = old.where(F.col("valid_to") == F.lit(last_stored_day))
    continuing = runs.where(F.col("valid_from") == F.lit(first_new_day))
    extended = open_versions.join(continuing.select("_k", F.col("valid_to").alias("_new_to")), "_k", "inner").select(
        *keyed, "valid_from", F.col("_new_to").alias("valid_to")
    )
    kept = old.where(F.col("valid_to") != F.lit(last_stored_day)).unionByName(
        open_versions.join(continuing.select("_k"), "_k", "left_anti")
    )
    opened = runs.where(F.col("valid_from") != F.lit(first_new_day)).unionByName(
        continuing.join(open_versions.select("_k"), "_k", "left_anti")
    )
    return kept.drop("_k").unionByName(extended).unionByName(opened.drop("_k"))
