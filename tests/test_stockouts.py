"""Stock-outs, restock needs, merged catalog loads and the wrong-update model on worked examples."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import quality_model, stockouts
from stockflow.settings import DEFAULT_SETTINGS
from tests.conftest import data_root
from tests.helpers import calendar_rows, spark_bag, write_sources

DAILY = "date date, inventory_location string, location_id bigint, variant_id bigint, msa string, inventory_quantity bigint"


def day(n):
    return dt.date(2021, 1, n)


def test_lost_sales_follow_the_rate_of_days_in_stock(spark):
    quantities = {1: 5, 2: 4, 3: 2, 4: 1, 5: 0, 6: -1, 7: 0, 8: None}
    rows = [(day(n), "NYC-1", 3, 7, "NYC", q) for n, q in quantities.items()]
    rows += [(day(1), "NYC-2", 4, 7, "NYC", 0), (day(1), "NYC-3", 5, 7, "NYC", 9), (day(1), None, 6, 7, None, 0)]
    sold = [(3, 7, day(1), 6, 1), (3, 7, day(3), 3, 0), (3, 7, day(5), 3, 0), (3, 7, day(8), 50, 0)]
    sales = spark.createDataFrame(sold, "sales_location_id bigint, variant_id bigint, local_order_date date, sales_quantity bigint, refund_quantity bigint")
    got = stockouts.stockout_lost_sales(spark.createDataFrame(rows, DAILY), sales)
    assert {tuple(r) for r in got.collect()} == {(3, 7, 4, 3, 2.0, 4.0), (4, 7, 0, 1, None, None)}


def test_episodes_are_unbroken_runs_of_days(spark):
    warehouse = "NYC-Central Warehouse"
    quantities = {1: 0, 2: -3, 3: 4, 4: 0, 6: 0, 7: 0, 8: None}
    rows = [(day(n), "NYC-1", 3, 7, "NYC", q) for n, q in quantities.items()] + [(day(2), "NYC-1", 9, 7, "NYC", 5), (day(1), "NYC-2", 4, 7, "NYC", 0)]
    rows += [(day(n), warehouse, 8, 7, "NYC", q) for n, q in {2: 5, 4: 0, 6: 1, 7: 2}.items()]
    got = stockouts.stockout_episodes(spark.createDataFrame(rows, DAILY), DEFAULT_SETTINGS)
    assert {tuple(r) for r in got.collect()} == {
        ("NYC-1", 7, day(1), day(2), 2, 1, False),
        ("NYC-1", 7, day(4), day(4), 1, 0, False),
        ("NYC-1", 7, day(6), day(7), 2, 2, False),
        ("NYC-2", 7, day(1), day(1), 1, 0, True),
    }


def test_episodes_add_up_to_the_days_out(spark):
    root = f"{data_root()}/odd"
    summed = jobs.stockout_episodes(spark, root).groupBy("inventory_location", "variant_id").agg(F.sum("days_out").alias("days_out"))
    days = jobs.stockout_days(spark, root).where(~F.col("inventory_location").isin(*DEFAULT_SETTINGS.warehouses) & (F.col("days_out") > 0))
    assert spark_bag(summed) == spark_bag(days.select("inventory_location", "variant_id", "days_out"))


def test_merged_loads_name_their_changes(spark, scratch_dir):
    def load(at, **bins):
        return [
            {"load_date": at, "variant_id_shopify": ord(v), "qty_per_bin": 2, "qty_of_bins": n, "msa": "New York"} for v, n in bins.items()
        ]

    first, second, partial = (dt.datetime(2021, 1, *t) for t in ((5, 5), (6, 5), (6, 9)))
    loads = load(first, a=1, b=1, c=1)
    merged = []
    for more in ([], load(second, a=1, b=2, c=1), load(partial, a=1, c=3)):
        loads += more
        source = write_sources(spark, f"{scratch_dir}/in", {"catalog_loads": loads})
        got = jobs.catalog_history_merge(spark, source, output_dir=f"{scratch_dir}/out")
        again = jobs.catalog_history_merge(spark, source, output_dir=f"{scratch_dir}/out")
        whole = jobs.catalog_history_intervals(spark, source, f"{scratch_dir}/whole{len(loads)}")
        assert spark_bag(got) == spark_bag(again) and spark_bag(got.drop("change")) == spark_bag(whole)
        merged.append({(chr(r.variant_id_shopify), r.qty_of_bins, r.valid_from.day, r.valid_to.day, r.change) for r in got.collect()})
    assert merged[0] == {("a", 1, 5, 5, "opened"), ("b", 1, 5, 5, "opened"), ("c", 1, 5, 5, "opened")}
    assert merged[1] == {("a", 1, 5, 6, "extended"), ("b", 1, 5, 5, "closed"), ("b", 2, 6, 6, "opened"), ("c", 1, 5, 6, "extended")}
    # b is gone from the day's last load, so its version of that day leaves the history.
    assert merged[2] == {("a", 1, 5, 6, "kept"), ("b", 1, 5, 5, "kept"), ("c", 1, 5, 5, "closed"), ("c", 3, 6, 6, "opened")}


def test_restock_needs_follow_late_and_repeated_changes(spark, scratch_dir):
    def level(hour, quantity, location=31, item=21):
        return {"updated_at": f"2021-01-05T{hour:02}:00:00-05:00", "inventory_item_id": item, "location_id": location, "available": quantity}

    tables = {
        "product_variants": [{"id": 11, "inventory_item_id": 21}, {"id": 12, "inventory_item_id": 21}, {"id": None, "inventory_item_id": 21}],
        "locations": [{"id": 31, "name": "NYC-1"}, {"id": 31, "name": "NYC-2"}, {"id": 32, "name": "NYC-Central Warehouse"}, {"id": 33, "name": None}],
        "catalog_loads": [
            {"load_date": dt.datetime(2021, 1, d), "variant_id_shopify": 11, "qty_per_bin": 2, "qty_of_bins": n, "msa": "New York"}
            for d, n in ((4, 50), (5, 5), (5, 4), (5, None))
        ],
        "inventory_levels": [level(9, 4), level(8, 1), level(9, 4), level(9, 0, 32), level(9, 0, 33), level(9, None, 31, 22), {"updated_at": "soon"}],
    }
    source = write_sources(spark, f"{scratch_dir}/in", tables)
    got = jobs.streaming_restock_needs(spark, source, f"{scratch_dir}/state")
    assert [tuple(r) for r in got.collect()] == [(31, 21, 11, "NYC", 4, 10, 6)]
    # Later input: a late row, which changes nothing, and a newer one.
    more = write_sources(spark, f"{scratch_dir}/more", {"inventory_levels": [level(7, 9), level(10, -2)]})
    spark.read.parquet(f"{more}/inventory_levels.parquet").write.mode("append").parquet(f"{source}/inventory_levels.parquet")
    got = jobs.streaming_restock_needs(spark, source, f"{scratch_dir}/state")
    assert [tuple(r) for r in got.collect()] == [(31, 21, 11, "NYC", -2, 10, 12)]


def test_wrong_updates_with_a_common_defect_are_recognised(spark, scratch_dir):
    # Made-up updates: every ninth one jumps up by hundreds of units and is listed as wrong.
    levels, wrong = [], []
    for n in range(900):
        at = dt.datetime(2021, 1, 1) + dt.timedelta(hours=3 * n)
        text, bad = f"{at:%Y-%m-%dT%H:%M:%S}-05:00", n % 9 == 4
        levels.append({"updated_at": text, "inventory_item_id": 21, "location_id": 31, "available": 20 + n % 7 + 400 * bad, "_sdc_received_at": at})
        if bad:
            wrong.append({"inventory_location": "NYC-1", "variant_id": 11, "inventory_update_utc_timestamp": text})
    source = write_sources(
        spark,
        f"{scratch_dir}/in",
        {
            "inventory_levels": levels,
            "wrong_inventory_records": wrong,
            "calendar_dates": calendar_rows("2021-01-01", "2021-01-05"),
            "product_variants": [{"id": 11, "inventory_item_id": 21}],
            "locations": [{"id": 31, "name": "NYC-1"}],
        },
    )
    p = jobs.pipeline(spark, source)
    s = p.sources
    labelled = quality_model.labelled_updates(p.valid_levels, s.product_variants, s.locations, s.wrong_inventory_records, p.settings)
    scores, auc = quality_model.bad_record_scores(labelled)
    assert scores.count() == 900 and scores.where("listed_wrong = 1").count() == 100
    assert auc >= 0.8
