"""Streaming jobs end equal to their batch results, whatever the arrival order, and
resume from their checkpoint after a stop."""

import os

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans import diagnostics as D
from stockflow.plans import inventory as I
from stockflow.streaming import jobs as ST
from stockflow.sources.tables import Sources
from stockflow.streaming.common import stream_source
from tests.conftest import data_root
from tests.helpers import spark_bag


def _split(spark, src_root, name, dest, parts, seed, keep=None):
    """Write ``name`` as ``parts`` files in a shuffled order; ``keep`` limits which part
    numbers are written (the rest can be added later)."""
    df = Sources(spark, src_root).table(name).withColumn("_part", F.floor(F.rand(seed) * parts).cast("int"))
    for part in (keep if keep is not None else range(parts)):
        df.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(os.path.join(dest, f"{name}.parquet"))


def test_current_stock_stream_matches_batch_and_resumes(spark, tmp_path):
    src = f"{data_root()}/odd"
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _split(spark, src, "inventory_levels", feed, 6, seed=3, keep=[4, 1, 5])
    ST.streaming_current_stock(spark, feed, state, max_files_per_trigger=1)
    _split(spark, src, "inventory_levels", feed, 6, seed=3, keep=[0, 3, 2])
    got = ST.streaming_current_stock(spark, feed, state, max_files_per_trigger=1)
    assert spark_bag(got) == spark_bag(jobs.current_stock_by_location(spark, src))


def test_low_stock_alert_stream_matches_batch(spark, tmp_path):
    src = f"{data_root()}/odd"
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _split(spark, src, "inventory_levels", feed, 4, seed=5)
    got = ST.streaming_low_stock_alerts(spark, feed, state, threshold=0, max_files_per_trigger=1)
    valid, _ = I.validate_inventory_levels(Sources(spark, src).inventory_levels)
    assert spark_bag(got) == spark_bag(ST.low_stock_alerts(ST.stock_levels(valid), 0))


def test_net_sales_stream_matches_batch_with_lines_before_orders(spark, tmp_path):
    src = f"{data_root()}/odd"
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    for name in ("order_line_items", "refund_line_items"):
        _split(spark, src, name, feed, 3, seed=7)
    _split(spark, src, "shop_orders", feed, 3, seed=7, keep=[0])
    ST.streaming_daily_net_sales(spark, feed, state, max_files_per_trigger=1)
    _split(spark, src, "shop_orders", feed, 3, seed=7, keep=[2, 1])
    got = ST.streaming_daily_net_sales(spark, feed, state, max_files_per_trigger=1)
    assert spark_bag(got) == spark_bag(jobs.daily_net_sales(spark, src))


def test_live_order_counts_take_back_later_cancellations(spark, tmp_path):
    src = f"{data_root()}/odd"
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    orders = Sources(spark, src).shop_orders
    orders.where("cancelled_at is null").coalesce(1).write.parquet(os.path.join(feed, "shop_orders.parquet"))
    ST.streaming_shop_order_counts(spark, feed, state, max_files_per_trigger=1)
    orders.where("cancelled_at is not null").coalesce(1).write.mode("append").parquet(os.path.join(feed, "shop_orders.parquet"))
    got = ST.streaming_shop_order_counts(spark, feed, state, max_files_per_trigger=1)
    expected = ST.live_order_counts(ST.orders_by_state(orders, jobs.DEFAULT_SETTINGS))
    assert spark_bag(got) == spark_bag(expected.select("schema_src", "local_order_date", "live_orders"))
    exact = {
        (r.schema_src, r.local_order_date): r.orders - r.cancelled_orders for r in jobs.cancelled_order_share(spark, src).collect()
    }
    assert {(r.schema_src, r.local_order_date): r.live_orders for r in got.collect()} == exact


def test_net_sales_stream_with_orders_first_and_no_refunds_yet(spark, tmp_path):
    src = f"{data_root()}/odd"
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _split(spark, src, "shop_orders", feed, 2, seed=9)
    empty = Sources(spark, src)
    for name in ("order_line_items", "refund_line_items"):
        empty.table(name).limit(0).write.parquet(os.path.join(feed, f"{name}.parquet"))
    first = ST.streaming_daily_net_sales(spark, feed, state, max_files_per_trigger=1)
    assert first.where("variant_id is not null").count() == 0
    _split(spark, src, "order_line_items", feed, 2, seed=9)
    _split(spark, src, "refund_line_items", feed, 2, seed=9)
    got = ST.streaming_daily_net_sales(spark, feed, state, max_files_per_trigger=1)
    assert spark_bag(got) == spark_bag(jobs.daily_net_sales(spark, src))


def test_later_batches_do_no_more_work_than_early_ones(spark, tmp_path):
    levels = Sources(spark, f"{data_root()}/odd").inventory_levels.limit(40)
    feed, checkpoint = tmp_path / "feed", str(tmp_path / "checkpoint")
    for _ in range(12):
        levels.coalesce(1).write.mode("append").parquet(str(feed / "inventory_levels.parquet"))
    stream = stream_source(spark, str(feed / "inventory_levels.parquet"), "inventory_levels", max_files_per_trigger=1)
    query = (
        D.current_stock_by_location(I.validate_inventory_levels(stream)[0])
        .writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.numInputRows]
    assert len(batches) == 12
    # The same rows again: a batch reads its own file only, and the state does not grow.
    assert {p.numInputRows for p in batches} == {40}
    assert len({p.stateOperators[0].numRowsTotal for p in batches}) == 1
