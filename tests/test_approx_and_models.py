"""Approximate aggregates stay inside their stated error; models are checked on
held-out data."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import forecast as FC
from stockflow.plans import quality_model as QM
from tests.conftest import data_root
from tests.helpers import write_sources


def test_approx_distinct_in_stock_within_tolerance(spark):
    root = f"{data_root()}/sf0.01"
    daily = jobs.daily_inventory(spark, root)
    exact = {
        (r.date, r.msa): r.n
        for r in daily.where("msa is not null and inventory_quantity > 0 and variant_id is not null")
        .groupBy("date", "msa").agg(F.count_distinct("variant_id").alias("n")).collect()
    }
    approx = {(r.date, r.msa): r.in_stock_variants for r in jobs.approx_distinct_in_stock(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_variants_sold_within_tolerance(spark):
    root = f"{data_root()}/sf0.01"
    net = jobs.daily_net_sales(spark, root)
    exact = {
        (r.schema_src, r.week_start): r.n
        for r in net.where("variant_id is not null and sku_sales_quantity > 0")
        .groupBy("schema_src", F.trunc("local_order_date", "week").alias("week_start"))
        .agg(F.count_distinct("variant_id").alias("n")).collect()
    }
    approx = {(r.schema_src, r.week_start): r.variants_sold for r in jobs.approx_distinct_variants_sold(spark, root).collect()}
    assert set(approx) == set(exact)
    assert max(abs(approx[k] - v) / v for k, v in exact.items()) <= 0.10


def test_approx_quantiles_within_one_percent_of_rank(spark):
    root = f"{data_root()}/sf0.01"
    values = {}
    for r in jobs.daily_inventory(spark, root).where("msa is not null and inventory_quantity is not null").select(
        "date", "msa", "inventory_quantity"
    ).collect():
        values.setdefault((r.date, r.msa), []).append(r.inventory_quantity)
    got = {(r.date, r.msa): (r.median_quantity, r.p90_quantity) for r in jobs.approx_stock_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        for q, value in zip((0.5, 0.9), got[key]):
            rank = math.ceil(q * n)
            allowed = set(vals[max(0, rank - 1 - slack): min(n, rank + slack)])
            assert value in allowed, (key, q, value)


def test_forecast_of_weekly_demand_on_a_held_out_week(spark):
    """Restocking plans a week's units per market and variant: on the last week, held
    out, the forecast's squared error on those weekly totals beats forecasting zero,
    and its total volume is within 15% of what sold."""
    root = f"{data_root()}/sf0.01"
    p = jobs.pipeline(spark, root)
    daily = FC.market_daily_units(p.daily_net_sales, p.settings)
    last = FC.last_sales_day(daily)
    cutoff = last - dt.timedelta(days=7)
    forecast = FC.demand_forecast(daily, p.daily_catalog, cutoff)
    assert forecast.select("msa", "variant_id", "forecast_date").distinct().count() == forecast.count()
    predicted = forecast.groupBy("msa", "variant_id").agg(F.sum("forecast_units").alias("f"))
    actual = daily.where(F.col("local_order_date") > F.lit(cutoff)).groupBy("msa", "variant_id").agg(F.sum("units").alias("a"))
    joined = predicted.join(actual, ["msa", "variant_id"], "full").fillna(0.0, ["f"]).fillna(0, ["a"])
    m = joined.agg(
        F.avg((F.col("f") - F.col("a")) ** 2).alias("model"), F.avg(F.col("a") ** 2).alias("zero"),
        F.sum("f").alias("total_f"), F.sum("a").alias("total_a"),
    ).first()
    assert m.model < m.zero
    assert abs(m.total_f - m.total_a) <= 0.15 * m.total_a


def test_bad_record_classifier_scores_every_update_once(spark):
    root = f"{data_root()}/sf0.01"
    p = jobs.pipeline(spark, root)
    s = p.sources
    labelled = QM.labelled_updates(p.valid_levels, s.product_variants, s.locations, s.wrong_inventory_records, p.settings)
    scores, auc = QM.bad_record_scores(labelled)
    assert scores.count() == p.valid_levels.distinct().count()
    bounds = scores.agg(F.min("wrong_probability"), F.max("wrong_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert 0.0 <= auc <= 1.0
    assert scores.where("listed_wrong = 1").count() > 0


def test_bad_record_classifier_reads_the_change_log_once(spark):
    scores = jobs.bad_record_classifier(spark, f"{data_root()}/sf0.001")
    assert scores.inputFiles() and all("/labelled_updates/" in f for f in scores.inputFiles())


def test_an_update_is_listed_under_any_of_its_names(spark, scratch_dir):
    log = {"inventory_item_id": 21, "location_id": 31, "current_indicator": "N", "schema_src": "shop_ny"}
    times = ["2020-09-08T12:00:00-04:00", "2020-09-08T18:00:00-04:00", "2020-09-09T12:00:00-04:00"]
    root = write_sources(spark, scratch_dir, {
        "inventory_levels": [{**log, "updated_at": t, "available": n} for t, n in zip(times, (5, 3, 4))],
        "product_variants": [{"_sdc_source_key_id": 1, "id": i, "inventory_item_id": 21} for i in (11, 12)],
        "locations": [{"id": 31, "name": name} for name in ("NYC-001-GV01", "NYC-001-GV02")],
        "wrong_inventory_records": [{"inventory_location": "NYC-001-GV02", "variant_id": 12, "inventory_update_utc_timestamp": times[1]}],
    })
    p = jobs.pipeline(spark, root)
    s = p.sources
    labelled = QM.labelled_updates(p.valid_levels, s.product_variants, s.locations, s.wrong_inventory_records, p.settings)
    got = labelled.select("updated_at", "label", "inventory_location", "variant_id", "jump", "updates_that_day").orderBy("updated_at").collect()
    assert [tuple(r) for r in got] == [
        (times[0], 0.0, "NYC-001-GV01", 11, 0.0, 2.0), (times[1], 1.0, "NYC-001-GV01", 11, -2.0, 2.0), (times[2], 0.0, "NYC-001-GV01", 11, 1.0, 1.0)
    ]
