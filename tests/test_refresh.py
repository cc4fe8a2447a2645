"""Publishing runs: incremental refreshes equal full builds, reruns are safe."""

import datetime as dt

from stockflow import jobs
from tests.conftest import data_root
from tests.helpers import spark_bag


def test_incremental_daily_inventory_equals_full_build(spark, scratch_dir):
    root = f"{data_root()}/sf0.01"
    got = jobs.incremental_daily_inventory_refresh(spark, root, previous_as_of="2021-02-15 06:00:00", output_dir=scratch_dir)
    assert spark_bag(got) == spark_bag(jobs.daily_inventory(spark, root))
    # a second run with nothing new keeps the table
    again = jobs.incremental_daily_inventory_refresh(spark, root, output_dir=scratch_dir)
    assert spark_bag(again) == spark_bag(got)


def test_incremental_scorecard_equals_full_build(spark, scratch_dir):
    root = f"{data_root()}/odd"
    got = jobs.incremental_scorecard_refresh(spark, root, from_date=dt.date(2021, 1, 10), output_dir=scratch_dir)
    full = jobs.pipeline(spark, root).market_scorecard()
    assert spark_bag(got) == spark_bag(full)


def test_refresh_all_reports_counts_and_reruns(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    first = {r.report: r.row_count for r in jobs.refresh_all_reports(spark, root, output_dir=scratch_dir).collect()}
    p = jobs.pipeline(spark, root)
    assert first == {
        "daily_location_inventory": p.location_restock_report().count(),
        "warehouse_restock": p.warehouse_gated_restock_report().count(),
        "score_card": p.market_scorecard().count(),
    }
    second = {r.report: r.row_count for r in jobs.refresh_all_reports(spark, root, output_dir=scratch_dir).collect()}
    assert second == first


def test_reload_in_place_keeps_definition_and_replaces_rows(spark, scratch_dir):
    root = f"{data_root()}/sf0.001"
    table = "score_card_reload_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    once = jobs.reload_scorecard_in_place(spark, root, table=table, output_dir=scratch_dir)
    schema = once.schema
    twice = jobs.reload_scorecard_in_place(spark, root, table=table, output_dir=scratch_dir)
    assert twice.schema == schema
    assert spark_bag(twice) == spark_bag(jobs.pipeline(spark, root).market_scorecard())


def test_order_upsert_is_idempotent_and_order_free(spark, scratch_dir, tmp_path):
    root = f"{data_root()}/odd"
    orders = jobs.Sources(spark, root).shop_orders
    one_shot = spark_bag(jobs.upsert_orders_current_state(spark, root, output_dir=scratch_dir))
    assert spark_bag(jobs.upsert_orders_current_state(spark, root, output_dir=scratch_dir)) == one_shot
    late, early = orders.where("_sdc_batched_at >= '2021-01-01'"), orders.where("not (_sdc_batched_at >= '2021-01-01') or _sdc_batched_at is null")
    other = str(tmp_path / "orders")
    jobs.RF.merge_order_versions(spark, late, other)
    assert spark_bag(jobs.RF.merge_order_versions(spark, early, other)) == one_shot


def test_point_in_time_report_after_every_arrival_equals_the_report(spark):
    root = f"{data_root()}/sf0.001"
    late = "2030-01-01 00:00:00"
    got = jobs.point_in_time_location_report(spark, root, as_of=late)
    assert spark_bag(got) == spark_bag(jobs.pipeline(spark, root, late).location_restock_report())


def test_catalog_history_merge_equals_full_history(spark, scratch_dir):
    from stockflow.plans import catalog as C

    root = f"{data_root()}/sf0.01"
    catalog = jobs.pipeline(spark, root).daily_catalog
    cut = dt.date(2021, 1, 15)
    stored = C.catalog_history_intervals(catalog.where(f"date <= '{cut}'"))
    last = catalog.where(f"date <= '{cut}'").agg({"date": "max"}).first()[0]
    merged = C.merge_catalog_history(stored, catalog, last)
    assert spark_bag(merged) == spark_bag(C.catalog_history_intervals(catalog))
    # the stored job: a second run with no new days keeps the history
    first = jobs.catalog_history_intervals(spark, root, output_dir=scratch_dir)
    again = jobs.catalog_history_intervals(spark, root, output_dir=scratch_dir)
    assert spark_bag(again) == spark_bag(first)


def test_default_state_is_kept_apart_per_source_folder(spark):
    small, odd = f"{data_root()}/sf0.001", f"{data_root()}/odd"
    jobs.upsert_orders_current_state(spark, small)
    jobs.catalog_history_intervals(spark, small)
    got_orders = jobs.upsert_orders_current_state(spark, odd)
    got_history = jobs.catalog_history_intervals(spark, odd)
    from stockflow.plans import catalog as C
    from stockflow.plans.orders import current_order_state

    assert spark_bag(got_orders) == spark_bag(current_order_state(jobs.Sources(spark, odd).shop_orders))
    assert spark_bag(got_history) == spark_bag(C.catalog_history_intervals(jobs.pipeline(spark, odd).daily_catalog))
