"""Worked examples on small tables built by the tests (all rows here are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.functions import time as T
from stockflow.functions.quantities import days_of_supply, whole_bin_restock
from stockflow.plans import reports as R
from stockflow.plans import sales as S
from stockflow.settings import DEFAULT_SETTINGS
from tests.helpers import calendar_rows, write_sources


def test_offset_text_is_read_as_wall_clock_plus_offset(spark):
    df = spark.createDataFrame(
        [("2021-06-08T00:38:18-04:00",), ("2020-11-13T18:27:55Z",), ("2020-09-30T15:45:32.160-05:00",), ("2021-02-30T00:00:00-04:00",), ("2021-03-14T24:00:00+05:00",)],
        "u string",
    )
    rows = df.select(
        "u", T.valid_offset_text("u").alias("ok"), T.local_from_offset_text("u").alias("local"), T.utc_from_offset_text("u").alias("utc")
    ).collect()
    got = {r.u: (r.ok, r.local, r.utc) for r in rows}
    assert got["2021-06-08T00:38:18-04:00"] == (True, dt.datetime(2021, 6, 7, 20, 38, 18), dt.datetime(2021, 6, 8, 4, 38, 18))
    for bad in ["2020-11-13T18:27:55Z", "2020-09-30T15:45:32.160-05:00", "2021-02-30T00:00:00-04:00", "2021-03-14T24:00:00+05:00"]:
        assert got[bad] == (False, None, None)


def test_report_calendar_shifts_two_days(spark, tmp_path):
    root = write_sources(spark, str(tmp_path), {"calendar_dates": calendar_rows("2020-09-05", "2020-09-08")})
    rows = {r.date: r for r in jobs.report_calendar(spark, root).collect()}
    assert set(rows) == {dt.date(2020, 9, 9), dt.date(2020, 9, 10)}
    first = rows[dt.date(2020, 9, 9)]
    assert (first.day_of_week_num, first.day_of_week) == (1, "Wednesday")


def _order(i, created, shop="shop_ny", cancelled=None, location=None):
    return {"id": i, "created_at": created, "cancelled_at": cancelled, "schema_src": shop, "location_id": location}


def test_net_sales_count_repeated_refunds_as_the_scorecard_does(spark, tmp_path):
    t = dt.datetime(2020, 10, 1, 12)
    orders = [_order(1, t), _order(2, t)]
    lines = [
        {"_sdc_source_key_id": 1, "id": 11, "variant_id": 100, "quantity": 5},
        {"_sdc_source_key_id": 2, "id": 21, "variant_id": 200, "quantity": 5},
    ]
    refunds = [
        {"_sdc_source_key_id": 900, "id": 1, "line_item_id": 11, "quantity": 1},
        {"_sdc_source_key_id": 901, "id": 2, "line_item_id": 11, "quantity": 2},
        {"_sdc_source_key_id": 902, "id": 3, "line_item_id": 21, "quantity": 1},
        {"_sdc_source_key_id": 903, "id": 4, "line_item_id": 21, "quantity": 1},
    ]
    root = write_sources(spark, str(tmp_path), {"shop_orders": orders, "order_line_items": lines, "refund_line_items": refunds})
    net = {r.variant_id: r.sku_sales_quantity for r in jobs.daily_net_sales(spark, root).collect()}
    assert net == {100: 7, 200: 4}
    first = {r.variant_id: r.sku_sales_quantity for r in jobs.daily_net_sales_refunds_first(spark, root).collect()}
    assert first == {100: 2, 200: 3}


def test_cancelled_version_does_not_hide_the_uncancelled_one(spark, tmp_path):
    t = dt.datetime(2020, 10, 1, 12)
    orders = [_order(1, t), _order(1, t, cancelled=dt.datetime(2020, 10, 2))]
    lines = [{"_sdc_source_key_id": 1, "id": 11, "variant_id": 100, "quantity": 3}]
    root = write_sources(spark, str(tmp_path), {"shop_orders": orders, "order_line_items": lines})
    assert [r.sku_sales_quantity for r in jobs.daily_net_sales(spark, root).collect()] == [3]
    share = jobs.cancelled_order_share(spark, root).collect()[0]
    assert (share.orders, share.cancelled_orders, share.cancelled_share) == (1, 1, 1.0)


def _stock_sales_rows(spark, repeats_on=None):
    rows = []
    for i in range(9):
        d = dt.date(2020, 9, 9) + dt.timedelta(days=i)
        copies = 2 if d == repeats_on else 1
        for c in range(copies):
            rows.append((d, d - dt.timedelta(days=7), "x", "NYC", 100, 10, i + 1, f"cat{c}", None, None, None))
    schema = "date date, last_7_days_begin date, day_of_week string, msa string, variant_id bigint, inventory_quantity bigint, sku_sales_quantity bigint, macro_category string, micro_category string, target_selection string, load_timestamp timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_trailing_seven_days_of_sales(spark):
    card = R.market_scorecard(_stock_sales_rows(spark), DEFAULT_SETTINGS)
    got = {r.date: r.last_7_days_sku_sales for r in card.collect()}
    assert all(got[dt.date(2020, 9, 9) + dt.timedelta(days=i)] is None for i in range(7))
    assert got[dt.date(2020, 9, 16)] == 28
    assert got[dt.date(2020, 9, 17)] == 35


def test_repeated_rows_multiply_trailing_sales_unless_keys_are_deduplicated(spark):
    rows = _stock_sales_rows(spark, repeats_on=dt.date(2020, 9, 17))
    plain = [r.last_7_days_sku_sales for r in R.market_scorecard(rows, DEFAULT_SETTINGS).where("date = '2020-09-17'").collect()]
    assert plain == [70, 70]
    deduped = R.market_scorecard(R.one_row_per_key(rows), DEFAULT_SETTINGS, multiply_by_repeats=False)
    got = deduped.where("date = '2020-09-17'").collect()
    assert [(r.last_7_days_sku_sales, r.macro_category) for r in got] == [(35, "cat0")]


def test_null_market_or_variant_has_no_trailing_sales(spark):
    rows = _stock_sales_rows(spark).withColumn("msa", F.lit(None).cast("string"))
    assert {r.last_7_days_sku_sales for r in R.market_scorecard(rows, DEFAULT_SETTINGS).collect()} == {None}


def test_whole_bins_and_days_of_supply(spark):
    df = spark.createDataFrame([(7, 4, 5), (-2, 4, 5), (7, 0, 5), (None, 4, 5)], "stock long, per_bin int, bins int")
    current, refill, units = whole_bin_restock("bins", "per_bin", "stock")
    rows = df.select(current.alias("c"), refill.alias("r"), units.alias("u")).collect()
    assert [(r.c, r.r, r.u) for r in rows] == [(1.7, 3, 12), (-0.5, 5, 20), (None, None, None), (None, None, None)]
    dos = spark.createDataFrame([(20, 28), (20, 0), (None, 28), (-7, 7)], "stock long, sales long")
    assert [r[0] for r in dos.select(days_of_supply("stock", "sales", 7)).collect()] == [5.0, None, None, -7.0]


def _levels(item, location, when, qty, shop="shop_ny", received=None):
    return {
        "updated_at": when, "inventory_item_id": item, "location_id": location, "available": qty,
        "current_indicator": "N", "schema_src": shop, "_sdc_received_at": received or dt.datetime(2021, 3, 1),
    }


def test_excluded_locations_count_in_the_plain_scorecard_only(spark, tmp_path):
    tables = {
        "calendar_dates": calendar_rows("2020-10-01", "2020-10-06"),
        "locations": [
            {"id": 1, "name": "Team Pantry", "schema_src": "shop_mia"},
            {"id": 2, "name": "88 Harbor Point Dr", "schema_src": "shop_mia"},
        ],
        "product_variants": [{"_sdc_source_key_id": 7, "id": 100, "inventory_item_id": 500, "sku": "a"}],
        "products": [{"id": 7, "title": "Snack", "product_type": "Candy"}],
        "inventory_levels": [
            _levels(500, 1, "2020-10-03T10:00:00-04:00", 10, "shop_mia"),
            _levels(500, 2, "2020-10-05T10:00:00-04:00", 3, "shop_mia"),
        ],
    }
    root = write_sources(spark, str(tmp_path), tables)
    as_of = "2020-10-07 12:00:00"
    plain = jobs.pipeline(spark, root, as_of).market_scorecard()
    got = sorted((r.date, r.inventory_quantity) for r in plain.collect())
    assert got == [
        (dt.date(2020, 10, 3), 10), (dt.date(2020, 10, 4), 10), (dt.date(2020, 10, 5), 3), (dt.date(2020, 10, 6), 3), (dt.date(2020, 10, 7), 3),
    ]
    assert jobs.market_scorecard_drop_unmatched_locations(spark, root, as_of).count() == 0


def test_deleted_update_is_not_replaced_by_an_earlier_one_and_backfill_is_appended(spark, tmp_path):
    tables = {
        "calendar_dates": calendar_rows("2020-10-01", "2020-10-03"),
        "locations": [{"id": 1, "name": "NYC-118-GT01", "schema_src": "shop_ny"}],
        "product_variants": [{"_sdc_source_key_id": 7, "id": 100, "inventory_item_id": 500, "sku": "a"}],
        "inventory_levels": [
            _levels(500, 1, "2020-10-02T08:00:00-04:00", 4),
            _levels(500, 1, "2020-10-02T09:00:00-04:00", 9),
        ],
        "wrong_inventory_records": [
            {"inventory_location": "NYC-118-GT01", "variant_id": 100, "inventory_update_utc_timestamp": "2020-10-02T09:00:00-04:00"},
            {"inventory_location": None, "variant_id": 100, "inventory_update_utc_timestamp": "2020-10-02T09:00:00-04:00"},
        ],
        "inventory_backfill": [
            {"inventory_update_utc_timestamp": "2020-10-02T10:00:00-04:00", "inventory_update_local_timestamp": dt.datetime(2020, 10, 2, 6),
             "inventory_location": "NYC-118-GT01", "location_id": 1, "variant_id": 100, "inventory_quantity": 6, "schema_src": "shop_ny"},
        ],
    }
    root = write_sources(spark, str(tmp_path), tables)
    rows = jobs.corrected_inventory_updates(spark, root).collect()
    assert sorted(r.inventory_quantity for r in rows) == [6]


def test_sales_desk_orders_are_credited_to_their_location(spark, tmp_path):
    t = dt.datetime(2020, 10, 1, 12)
    tables = {
        "locations": [{"id": 55, "name": "NYC-Central Warehouse", "schema_src": "shop_ny"}],
        "shop_orders": [
            {**_order(1, t), "customer__first_name": "Rep", "customer__last_name": "Desk 14"},
            {**_order(2, t, location=9), "customer__first_name": "Ann", "customer__last_name": None},
            {**_order(3, t), "customer__first_name": "Rep", "customer__last_name": "desk 14"},
        ],
    }
    root = write_sources(spark, str(tmp_path), tables)
    rows = {r.order_id: r.sales_location_id for r in jobs.reassigned_order_locations(spark, root).collect()}
    assert rows == {1: 55, 2: 9}
