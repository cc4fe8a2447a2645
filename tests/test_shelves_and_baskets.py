"""Shelf, basket and backtest jobs on small made-up tables, and the laws of their results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import baskets as B
from stockflow.plans import catalog as C
from stockflow.plans import forecast as FC
from stockflow.plans import shelves as SH
from stockflow.settings import DEFAULT_SETTINGS
from tests.conftest import data_root

DAY = dt.date(2021, 1, 5)
WAREHOUSE = "NYC-Central Warehouse"


def _report(spark, gaps):
    rows = [(DAY, "NYC", variant, location, gap) for variant, location, gap in gaps]
    return spark.createDataFrame(rows, "date date, msa string, variant_id bigint, inventory_location string, qty_replenishment bigint")


def test_spare_units_fill_the_gaps_of_other_locations(spark):
    gaps = [
        (1, "a", -5), (1, "b", 3), (1, "c", 4), (1, "c ", 1), (1, WAREHOUSE, -90), (1, "d", None), (1, "e", 0),
        (2, "a", -2), (2, "b", -3), (2, "c", 5),  # both givers and the taker end at the same unit
        (3, "a", -2), (4, "b", 2),  # nobody to give to, nobody to take from
    ]
    got = SH.location_transfer_plan(_report(spark, gaps), DEFAULT_SETTINGS)
    moves = sorted(tuple(r)[2:] for r in got.collect())
    assert moves == [(1, "a", "b", 5, 3, 1), (1, "a", "c", 5, 4, 4), (2, "a", "c", 2, 5, 2), (2, "b", "c", 3, 5, 3)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_transfer_plans_move_all_they_can_in_few_moves(spark, which):
    p = jobs.pipeline(spark, f"{data_root()}/{which}")
    report = p.stage(p.location_restock_report(), "report")
    key = ["date", "msa", "variant_id"]
    plan = p.stage(SH.location_transfer_plan(report, p.settings), "plan")
    assert plan.count() > 0 and plan.where("units <= 0 or from_location = to_location").count() == 0
    given = plan.groupBy(*key, "from_location").agg(F.sum("units").alias("u"), F.max("from_spare").alias("most"))
    taken = plan.groupBy(*key, "to_location").agg(F.sum("units").alias("u"), F.max("to_need").alias("most"))
    assert given.where("u > most").count() == 0 and taken.where("u > most").count() == 0
    gaps = (
        report.where(~F.trim("inventory_location").isin(*p.settings.warehouses))
        .groupBy(*key, F.trim("inventory_location").alias("l")).agg(F.max("qty_replenishment").alias("gap")).where("gap != 0")
        .groupBy(*key).agg(
            F.least(F.sum(F.greatest("gap", F.lit(0))), F.sum(F.greatest(-F.col("gap"), F.lit(0)))).alias("possible"), F.count("*").alias("locations")
        )
    )
    moved = plan.groupBy(*key).agg(F.sum("units").alias("moved"), F.count("*").alias("moves"))
    compared = gaps.join(moved, key, "left").fillna(0)
    assert compared.where("moved != possible or moves >= locations").count() == 0
    p.finish()


def test_availability_counts_locations_that_never_had_the_variant(spark):
    shelf = [(1, 7, 4), (1, 7, 0), (2, 7, 3), (3, 7, None), (4, 8, 1), (5, None, 2)]
    rows = [(DAY, "NYC", f"NYC-{location}", location, variant, units) for location, variant, units in shelf]
    rows += [(DAY, "NYC", WAREHOUSE, 6, 7, 50), (DAY, None, None, 9, 7, 50), (DAY, "NYC", "NYC-x", None, 7, 50)]
    daily = spark.createDataFrame(rows, "date date, msa string, inventory_location string, location_id bigint, variant_id bigint, inventory_quantity bigint")
    catalog = spark.createDataFrame([(DAY, "NYC", 7), (DAY, "NYC", 7), (DAY, "NYC", 9), (DAY, "LAX", 7)], "date date, msa string, variant_id_shopify bigint")
    got = SH.on_shelf_availability(daily, catalog, DEFAULT_SETTINGS)
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(7, 5, 3, 2, 0.4), (9, 5, 0, 0, 0.0)]


def test_units_on_hand_are_the_last_that_arrived(spark):
    schema = (
        "inventory_update_utc_timestamp string, inventory_update_local_timestamp timestamp_ntz, inventory_location string, location_id bigint,"
        "variant_id bigint, sku_id string, inventory_quantity bigint, current_inventory_indicator string, schema_src string"
    )
    series = {1: [5, 3, 4], 2: [5, -2, 1], 3: [4, 0], 4: [2, 2, 2], 5: [None, 6]}
    rows = [("", dt.datetime(2021, 1, 1 + n, 9), "NYC-1", 1, v, "", q, "Y", "shop_ny") for v, qs in series.items() for n, q in enumerate(qs)]
    rows.append(("", dt.datetime(2021, 1, 2, 9), None, 1, 1, "", 70, "Y", "shop_ny"))
    updates = spark.createDataFrame(rows + rows[:3], schema)  # the first series was sent twice
    got = SH.stock_age(updates, DEFAULT_SETTINGS.with_as_of("2021-01-10 00:30:00"))
    assert sorted((r.variant_id, r.arrived_on.day, r.units_left, r.age_days) for r in got.collect()) == [
        (1, 1, 3, 9), (1, 3, 1, 7), (2, 3, 1, 7), (4, 1, 2, 9), (5, 2, 6, 8)
    ]


def test_lift_compares_a_pair_with_chance(spark):
    at = dt.datetime(2021, 1, 5)
    orders = [(i, at, at if i == 11 else None) for i in range(12)] + [(0, at, None)]
    bought = {0: [1, 2], 1: [1, 2], 2: [2, 1], 3: [1], 4: [2], 5: [2], 6: [3], 7: [3], 8: [3], 9: [3], 10: [None], 11: [1, 2], 99: [1, 2]}
    lines = [(order, variant, 1) for order, variants in bought.items() for variant in variants] + [(0, 1, 6), (3, 2, 0), (3, 2, None)]
    baskets = B.baskets(
        spark.createDataFrame(orders, "id bigint, created_at timestamp_ntz, cancelled_at timestamp_ntz"),
        spark.createDataFrame(lines, "_sdc_source_key_id bigint, variant_id bigint, quantity bigint"),
        DEFAULT_SETTINGS,
    )
    assert [tuple(r) for r in B.variants_bought_together(baskets).collect()] == [(1, 2, 3, 4, 5, 1.5)]


def test_nameless_catalog_rows_get_the_one_variant_of_their_name(spark):
    schema = (
        "load_date timestamp_ntz, variant_id_shopify bigint, product_name string, macro_category string, micro_category string,"
        "target_selection string, qty_per_bin int, qty_of_bins int, msa string"
    )
    row = lambda day, variant, name, msa="New York": (dt.datetime(2021, 1, day), variant, name, "0", None, "Core", 2, 3, msa)
    loads = [
        row(4, 7, "Oat Bar"), row(4, 8, "Soda"), row(4, 9, "Soda"), row(4, 5, "Nuts"), row(4, 6, None), row(4, 4, "Tea", "Miami"),
        row(5, 1, "Oat Bar"), row(5, None, "Oat Bar"), row(5, 1, "Soda"), row(5, 1, "Nuts"), row(5, 5, "Nuts, salted"), row(5, 1, None), row(5, 1, "Tea"),
        row(6, 9, "Soda"), row(6, None, "Soda"), row(6, 1, "Soda", None),
    ]
    frame = spark.createDataFrame(loads, schema)
    catalog = C.daily_catalog(frame, DEFAULT_SETTINGS)
    got = C.repaired_catalog_rows(C.rows_without_variant(frame, DEFAULT_SETTINGS), catalog)
    assert {(r.date.day, r.product_name, r.variant_id_shopify, r.candidates) for r in got.collect()} == {
        (5, "Oat Bar", 7, 1), (5, "Soda", None, 2), (5, "Nuts", None, 0), (5, None, None, 0), (5, "Tea", None, 0), (6, "Soda", 8, 1)
    }
    assert got.count() == 6 and got.columns == [*catalog.columns, "candidates"]


def test_backtest_judges_the_forecast_that_the_planners_get(spark):
    p = jobs.pipeline(spark, f"{data_root()}/sf0.01")
    daily = p.stage(FC.market_daily_units(p.daily_net_sales, p.settings), "units")
    result = FC.forecast_backtest(daily).collect()
    assert sum(r.forecast_error for r in result) <= 0.8 * sum(r.repeat_error for r in result)
    for cutoff in {min(r.cutoff for r in result), max(r.cutoff for r in result)}:
        week = FC.demand_forecast(daily, p.daily_catalog, cutoff).groupBy("msa", "variant_id").agg(F.sum("forecast_units").alias("f"))
        after = daily.where(F.col("local_order_date").between(cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=7)))
        sold = after.groupBy("msa", "variant_id").agg(F.sum("units").alias("a"))
        judged = week.join(sold, ["msa", "variant_id"], "full").fillna(0).groupBy("msa").agg(F.sum((F.col("f") - F.col("a")) ** 2).alias("error"))
        expected = {r.msa: r.error for r in judged.collect()}
        for r in result:
            if r.cutoff == cutoff:
                assert r.forecast_error == pytest.approx(expected.get(r.msa, 0.0))
    p.finish()


def test_backtest_of_short_and_interrupted_sales(spark):
    schema = "msa string, variant_id bigint, local_order_date date, units bigint"
    assert FC.forecast_backtest(spark.createDataFrame([], schema)).count() == 0
    last = dt.date(2021, 3, 31)
    sales = lambda *ago: spark.createDataFrame([(msa, 1, last - dt.timedelta(days=d), 4) for msa, d in ago], schema)
    assert FC.forecast_backtest(sales(("NYC", 0), ("NYC", 33))).count() == 0
    got = FC.forecast_backtest(sales(("NYC", 0), ("NYC", 41), ("LAX", 7), ("LAX", 41), ("MIA", 6))).collect()
    assert {((last - r.cutoff).days, r.msa): tuple(r)[2:] for r in got} == {
        (7, "NYC"): (4, 16.0, 16.0), (14, "NYC"): (0, 1.0, 0.0),
        (7, "LAX"): (0, 1.0, 16.0), (14, "LAX"): (4, 9.0, 16.0),
        (7, "MIA"): (4, 16.0, 16.0),
    }


def test_transfer_plan_deals_gaps_anew_after_the_report_is_joined(spark):
    report = jobs.pipeline(spark, f"{data_root()}/sf0.001").location_restock_report()
    plan = SH.location_transfer_plan(report, DEFAULT_SETTINGS)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_stock_age_sorts_the_history_once(spark):
    updates = jobs.pipeline(spark, f"{data_root()}/sf0.001").updates(product_text=False)
    stored = spark.createDataFrame([], updates.schema)
    plan = SH.stock_age(stored, DEFAULT_SETTINGS)._jdf.queryExecution().sparkPlan().toString()
    plan += SH.stock_age(stored, DEFAULT_SETTINGS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "sku_id" not in plan.split("Sort [")[1].split("]")[0]
