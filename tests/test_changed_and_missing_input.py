"""Jobs that keep state when their input changes, and all kinds of jobs without input."""

import datetime as dt

import pytest

from stockflow import jobs
from stockflow.functions import time as T
from stockflow.plans import analytics, catalog, diagnostics, inventory, orders, refresh, sales
from stockflow.plans.pipeline import ReportPipeline
from stockflow.settings import DEFAULT_SETTINGS
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import Sources
from tests.helpers import calendar_rows, spark_bag, write_sources

STOCK = {
    "calendar_dates": calendar_rows("2020-09-07", "2020-09-20"),
    "product_variants": [{"_sdc_source_key_id": 1, "id": 11, "inventory_item_id": 21, "sku": "a"}],
    "products": [{"id": 1, "title": "Tea", "product_type": "drink"}],
    "locations": [{"id": 31, "name": "NYC-001-GV01", "schema_src": "shop_ny"}],
    "inventory_levels": [
        {"updated_at": "2020-09-09T12:00:00-04:00", "inventory_item_id": 21, "location_id": 31, "available": 3, "schema_src": "shop_ny",
         "_sdc_received_at": dt.datetime(2020, 9, 9, 17)}
    ],
}


def load(day, hour, bins, product="Tea"):
    return {"load_date": dt.datetime(2020, 9, day, hour), "variant_id_shopify": 11, "product_name": product, "qty_per_bin": 2, "qty_of_bins": bins, "msa": "New York"}


def test_full_refresh_takes_in_new_rows_at_the_same_run_time(spark, scratch_dir):
    as_of = "2020-09-15 06:00:00"
    counts = []
    for loads in ([load(12, 5, 5)], [load(12, 5, 5), load(13, 5, 5)]):
        source = write_sources(spark, f"{scratch_dir}/in", {**STOCK, "catalog_loads": loads})
        report = {r.report: r.row_count for r in jobs.refresh_all_reports(spark, source, as_of, f"{scratch_dir}/out").collect()}
        counts.append(report["daily_location_inventory"])
    assert counts == [1, 2]


def test_catalog_history_follows_later_loads_of_old_days(spark, scratch_dir):
    loads = [load(10, 5, 5), load(11, 5, 5), load(12, 5, 5)]
    for extra in ([], [load(12, 9, 9)], [load(11, 9, 7)], [load(14, 5, 9)]):
        loads += extra
        source = write_sources(spark, f"{scratch_dir}/in", {"catalog_loads": loads})
        got = jobs.catalog_history_intervals(spark, source, f"{scratch_dir}/out")
        whole = catalog.catalog_history_intervals(jobs.pipeline(spark, source).daily_catalog)
        assert spark_bag(got) == spark_bag(whole)
    assert sorted((r.qty_of_bins, r.valid_from.day, r.valid_to.day) for r in got.collect()) == [(5, 10, 10), (7, 11, 11), (9, 12, 14)]


def test_incremental_inventory_starts_from_nothing_and_sees_new_names(spark, scratch_dir):
    changes = ({"inventory_levels": []}, {}, {"locations": [{"id": 31, "name": "LAX-001-GV01", "schema_src": "shop_la"}]})
    for change in changes:
        sources = Sources(spark, write_sources(spark, f"{scratch_dir}/in", {**STOCK, **change}))
        settings = DEFAULT_SETTINGS.with_as_of("2020-09-15 06:00:00")
        got = refresh.incremental_daily_inventory_refresh(spark, sources, f"{scratch_dir}/out", settings)
        assert spark_bag(got) == spark_bag(ReportPipeline(sources, settings).daily_inventory())
    assert {r.msa for r in got.collect()} == {"LAX"}


def test_jobs_without_rows_give_empty_tables(spark, scratch_dir):
    source = write_sources(spark, f"{scratch_dir}/in", {})
    counts = jobs.source_quality_counts(spark, source).collect()
    assert len(counts) == len(SCHEMAS) and {r.row_count + r.distinct_rows + r.null_first_column for r in counts} == {0}
    for job in (jobs.demand_forecast_7d, jobs.bad_record_classifier, jobs.daily_sales_value, jobs.warehouse_pick_list):
        assert job(spark, source).count() == 0, job.__name__
    for job in (jobs.streaming_current_stock, jobs.streaming_daily_net_sales, jobs.streaming_shop_order_counts):
        assert job(spark, source).count() == 0, job.__name__


def test_update_text_ends_with_its_offset(spark):
    texts = spark.createDataFrame([("2021-06-08T00:38:18-04:00",), ("2021-06-08T00:38:18-04:00\n",)], "t string")
    assert [r[0] for r in texts.select(T.valid_offset_text("t")).collect()] == [True, False]


def test_a_fraction_over_a_day_is_late(spark):
    rows = [("2021-01-01T00:00:00-00:00", "s", dt.datetime(2021, 1, 2, 0, 0, 0, 900_000)), ("2021-01-01T00:00:00-00:00", "s", dt.datetime(2021, 1, 2))]
    levels = spark.createDataFrame(rows, "updated_at string, schema_src string, _sdc_received_at timestamp_ntz")
    report = diagnostics.late_arrival_report(levels).first()
    assert (report["rows"], report.late_rows, report.max_lag_hours) == (2, 1, pytest.approx(24 + 0.9 / 3600))


@pytest.mark.parametrize("name", ["NYC-1", None])
def test_an_update_without_a_time_ends_at_the_next_one(spark, name):
    columns = {c: None for c in inventory.UPDATE_COLUMNS}
    updates = [{**columns, "inventory_location": name, "variant_id": 1, "inventory_update_local_timestamp": t} for t in (None, dt.datetime(2021, 1, 5, 8))]
    schema = "inventory_update_utc_timestamp string, inventory_update_local_timestamp timestamp_ntz, inventory_location string, location_id bigint, variant_id bigint, sku_id string, product_type string, product_title string, inventory_quantity bigint, current_inventory_indicator string, schema_src string"
    table = spark.createDataFrame([tuple(u[c] for c in inventory.UPDATE_COLUMNS) for u in updates], schema)
    first = inventory.inventory_validity_intervals(table, DEFAULT_SETTINGS).where("start_timestamp is null").first()
    assert first.end_timestamp == dt.datetime(2021, 1, 5, 8)


def test_unattributed_rows_carry_their_own_week(spark):
    days = [dt.date(2020, 9, 15) + dt.timedelta(d) for d in range(4)]
    grid = spark.createDataFrame([(d, v) for d in days for v in (7, None)], "date date, variant_id bigint")
    sold = spark.createDataFrame([(days[0], 7, 2), (days[2], 7, 3)], "local_order_date date, variant_id bigint, sku_sales_quantity bigint")
    empty = spark.createDataFrame(
        [], "date date, last_7_days_begin date, day_of_week string, msa string, variant_id bigint, inventory_quantity bigint, sku_sales_quantity bigint, macro_category string, micro_category string, target_selection string, load_timestamp timestamp_ntz, last_7_days_sku_sales bigint"
    )
    rows = orders.scorecard_with_unattributed(empty, grid, sold, DEFAULT_SETTINGS).orderBy("date").collect()
    assert {(r.msa, r.location_code) for r in rows} == {("Miami", "MIA-blanks")}
    assert [r.last_7_days_sku_sales for r in rows if r.variant_id == 7] == [None, 2, 2, 5]
    assert {r.last_7_days_sku_sales for r in rows if r.variant_id is None} == {None}


def test_pick_list_shares_scarce_stock(spark):
    day, warehouse = dt.date(2021, 1, 5), "NYC-Central Warehouse"
    needs = [("A", 4), ("A", 6), ("B", 3), ("C", 5), (warehouse, 9), ("D", -1)]
    report = spark.createDataFrame([(day, "NYC", 1, n, q) for n, q in needs], "date date, msa string, variant_id bigint, inventory_location string, qty_replenishment bigint")
    daily = spark.createDataFrame([(day, "NYC", 1, warehouse, 8), (day, "NYC", 1, "A", 1)], "date date, msa string, variant_id bigint, inventory_location string, inventory_quantity bigint")
    rows = analytics.warehouse_pick_list(report, daily, DEFAULT_SETTINGS).collect()
    assert {(r.inventory_location, r.units_needed, r.units_to_pick) for r in rows} == {("A", 6, 6), ("C", 5, 2), ("B", 3, 0)}
    assert {(r.warehouse, r.warehouse_stock) for r in rows} == {(warehouse, 8)}


def test_sales_value_counts_repeated_rows_once(spark):
    tables = {
        "shop_orders": [{"id": i, "created_at": dt.datetime(2021, 1, 5, 12), "schema_src": "s"} for i in (1, 1, 2)],
        "order_line_items": [{"_sdc_source_key_id": 1, "id": 5, "variant_id": 9, "quantity": 3, "price": 2.5}] * 2
        + [{"_sdc_source_key_id": 1, "id": 6, "variant_id": 9, "quantity": 3, "price": None}],
        "refund_line_items": [{"id": 8, "line_item_id": 5, "quantity": 1}] * 2,
    }
    frames = [spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS[n].fieldNames()) for r in rows], SCHEMAS[n]) for n, rows in tables.items()]
    assert tuple(sales.daily_sales_value(*frames, DEFAULT_SETTINGS).first()) == (dt.date(2021, 1, 5), "s", 2, 7.5, 2.5)
