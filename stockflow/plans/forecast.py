"""Seven-day demand forecast per market and variant, for warehouse restocking.

The model is a seasonal average: the forecast for a future day is the mean of net
units on the same weekday over the last ``history_weeks`` weeks before the cutoff,
days without sales counting as zero.  It needs only grouped sums, so it scales with
the sales table like any aggregate, and it is easy to explain to the people who
restock from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.markets import lookup_code
from stockflow.settings import Settings

HISTORY_WEEKS = 4


def market_daily_units(net_sales: DataFrame, settings: Settings) -> DataFrame:
    """Net units per market, variant and order day (rows with a market and variant)."""
    return (
        net_sales.withColumn("msa", lookup_code("schema_src", settings.shop_to_market))
        .where(F.col("msa").isNotNull() & F.col("variant_id").isNotNull())
        .groupBy("msa", "variant_id", "local_order_date")
        .agg(F.sum("sku_sales_quantity").alias("units"))
    )


def demand_forecast(
    daily_units: DataFrame,
    catalog: DataFrame,
    cutoff: _dt.date,
    horizon_days: int = 7,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Forecast units for the ``horizon_days`` days after ``cutoff``.

    Forecast rows exist for every (market, variant) that sold in the history window
    or that the market's catalog carries on its last catalog day up to the cutoff.
    """
    start = cutoff - _dt.timedelta(days=7 * history_weeks - 1)
    window = daily_units.where(F.col("local_order_date").between(F.lit(start), F.lit(cutoff)))
    by_weekday = window.groupBy("msa", "variant_id", F.dayofweek("local_order_date").alias("_dow")).agg(
        (F.sum("units") / F.lit(float(history_weeks))).alias("forecast_units")
    )
    cat = catalog.where(F.col("date") <= F.lit(cutoff))
    last_day = cat.agg(F.max("date")).first()[0]
    keys = window.select("msa", "variant_id")
    if last_day is not None:
        keys = keys.unionByName(
            cat.where(F.col("date") == F.lit(last_day)).select("msa", F.col("variant_id_shopify").alias("variant_id"))
        )
    days = keys.distinct().select(
        "msa",
        "variant_id",
        F.explode(F.sequence(F.lit(cutoff + _dt.timedelta(days=1)), F.lit(cutoff + _dt.timedelta(days=horizon_days)))).alias(
            "forecast_date"
        ),
    )
    return (
        days.withColumn("_dow", F.dayofweek("forecast_date"))
        .join(by_weekday, ["msa", "variant_id", "_dow"], "left")
        .select("msa", "variant_id", "forecast_date", F.coalesce(F.col("forecast_units"), F.lit(0.0)).alias("forecast_units"))
    )


def last_sales_day(daily_units: DataFrame) -> _dt.date | None:
    return daily_units.agg(F.max("local_order_date")).first()[0]


def forecast_backtest(daily_units: DataFrame, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """How far weekly forecasts missed the past weeks of each market, against repeating the week before.

    Cutoffs lie whole weeks before the last order day, each with a full history behind it.
    Over seven days :func:`demand_forecast` comes to the mean of the last ``history_weeks``
    weekly totals.  So every week's total is handed to the cutoffs that it serves, as sales, as
    the week before or as history, and all cutoffs are judged in one aggregation.
    """
    first, last = daily_units.agg(F.min("local_order_date"), F.max("local_order_date")).first()
    cutoffs = 0 if last is None else max(0, ((last - first).days - 7 * history_weeks + 1) // 7)
    weeks_ago = F.floor(F.date_diff(F.lit(last).cast("date"), "local_order_date") / 7).cast("int")
    weekly = daily_units.groupBy("msa", "variant_id", weeks_ago.alias("week")).agg(F.sum("units").alias("units"))
    # Cutoff n lies n weeks before the last order day: week n ends on it, and week n - 1 follows it.
    served = weekly.withColumn("n", F.explode(F.sequence(F.col("week") - (history_weeks - 1), F.col("week") + 1)))
    units_if = lambda condition: F.sum(F.when(condition, F.col("units")).otherwise(0))
    judged = (
        served.where(F.col("n").between(1, cutoffs))
        .groupBy("msa", "n", "variant_id")
        .agg(
            units_if(F.col("week") == F.col("n") - 1).alias("actual"),
            units_if(F.col("week") == F.col("n")).alias("before"),
            (units_if(F.col("week") >= F.col("n")) / F.lit(float(history_weeks))).alias("forecast"),
        )
    )
    squared = lambda guess: F.sum(F.pow(F.col(guess) - F.col("actual"), F.lit(2.0)))
    errors = judged.groupBy("msa", "n").agg(
        F.sum("actual").alias("actual_units"), squared("forecast").alias("forecast_error"), squared("before").alias("repeat_error")
    )
    # A market has a row from its first sale on, also where it sold nothing for weeks.
    opened = weekly.groupBy("msa").agg(F.least(F.max("week") + 1, F.lit(cutoffs)).alias("_first"))
    rows = opened.where("_first >= 1").select("msa", F.explode(F.sequence(F.lit(1), F.col("_first"))).alias("n"))
    return (
        rows.join(errors, ["msa", "n"], "left")
        .fillna(0, ["actual_units", "forecast_error", "repeat_error"])
        .select(F.date_sub(F.lit(last).cast("date"), F.col("n") * 7).alias("cutoff"), "msa", "actual_units", "forecast_error", "repeat_error")
    )
