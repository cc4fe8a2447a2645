"""Plan shape, publishing and quarantine checks."""

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators.graph import connected_components
from stockflow.plans import inventory as I
from stockflow.plans.reports import warehouse_gated_restock_report
from stockflow.settings import DEFAULT_SETTINGS
from stockflow.sources.sinks import publish, published_versions, read_published
from stockflow.sources.tables import Sources
from tests.conftest import data_root
from tests.helpers import spark_bag


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "stage",
    ["location_restock_report", "warehouse_gated_restock_report", "market_scorecard", "daily_inventory", "daily_net_sales"],
)
def test_report_plans_have_no_python_and_no_pair_joins(spark, stage):
    p = jobs.pipeline(spark, f"{data_root()}/sf0.001")
    df = getattr(p, stage)
    df = df() if callable(df) else df
    plan = _plan(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, (stage, forbidden)


def test_filters_and_columns_reach_the_scan(spark):
    p = jobs.pipeline(spark, f"{data_root()}/sf0.001")
    plan = _plan(p.sales_lines)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<id:bigint,created_at:timestamp_ntz,cancelled_at:timestamp_ntz,schema_src:string>" in plan
    assert "ReadSchema: struct<_sdc_source_key_id:bigint,id:bigint,variant_id:bigint,quantity:bigint>" in plan


def test_lookups_do_not_shuffle_the_change_log(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as with lookups above the threshold
    try:
        p = jobs.pipeline(spark, f"{data_root()}/sf0.001")
        updates, intervals = _plan(p.updates()), _plan(I.inventory_validity_intervals(p.updates(), p.settings, named_only=True))
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" not in updates and "ShuffledHashJoin" not in updates
    # A variant's locations stay in one task, where their stock is summed before it is shuffled.
    assert re.search(r"hashpartitioning\(variant_id#\d+L, \d+\)", intervals)


def test_quarantine_and_valid_rows_add_up_to_the_input(spark, scratch_dir):
    root = f"{data_root()}/odd"
    p = jobs.pipeline(spark, root, staging_root=scratch_dir, quarantine=True)
    raw = Sources(spark, root).inventory_levels
    valid = p.valid_levels.select(*raw.columns)
    assert spark_bag(valid.unionByName(p.rejected_levels)) == spark_bag(raw)
    assert p.rejected_levels.count() > 0
    assert os.path.isdir(p.quarantine_path)


def test_published_versions_are_whole_and_newest_wins(spark, scratch_dir):
    a = spark.range(5).withColumnRenamed("id", "x")
    b = spark.range(7).withColumnRenamed("id", "x")
    assert read_published(spark, scratch_dir, "t") is None
    publish(a, scratch_dir, "t")
    publish(b, scratch_dir, "t")
    assert read_published(spark, scratch_dir, "t").count() == 7
    assert sorted(r.row_count for r in published_versions(spark, scratch_dir, "t").collect()) == [5, 7]
    # a data folder without a commit row is never read
    spark.range(3).write.parquet(f"{scratch_dir}/t/data/999999999999999-unfinished")
    assert read_published(spark, scratch_dir, "t").count() == 7


def test_connected_components_follow_links_to_any_depth(spark):
    # a chain 1-2-3-...-12 through alternating shared attributes, and a lone node 50
    links = [(i, f"a{i // 2}") if i % 2 == 0 else (i, f"a{(i - 1) // 2}") for i in range(1, 13)]
    links += [(i, f"b{(i + 1) // 2}") for i in range(1, 13)] + [(50, "z")]
    df = spark.createDataFrame(links, "node long, attribute string")
    labels = {r.node: r.label for r in connected_components(df).collect()}
    assert {labels[i] for i in range(1, 13)} == {1}
    assert labels[50] == 50


def test_connected_components_fail_rather_than_stop_early(spark):
    # a path of 30 nodes needs more rounds than the bound given here
    links = [(i, f"a{i}") for i in range(30)] + [(i + 1, f"a{i}") for i in range(29)]
    df = spark.createDataFrame(links, "node long, attribute string")
    with pytest.raises(RuntimeError, match="did not converge"):
        connected_components(df, max_rounds=3)
    labels = {r.node: r.label for r in connected_components(df).collect()}
    assert set(labels.values()) == {0} and len(labels) == 30


def test_series_neighbours_do_not_depend_on_segmenting(spark):
    updates = jobs.corrected_inventory_updates(spark, f"{data_root()}/odd")
    from stockflow.operators.history import next_in_series, previous_in_series

    order = I.interval_order(updates)
    keys = ["inventory_location", "variant_id"]
    for fn in (next_in_series, previous_in_series):
        plain = fn(updates, keys, order, "inventory_quantity", "n")
        cut = fn(updates, keys, order, "inventory_quantity", "n", segment=F.to_date("inventory_update_local_timestamp"))
        assert spark_bag(plain) == spark_bag(cut)


@pytest.mark.parametrize(
    "name",
    [
        "location_restock_report", "market_scorecard", "current_stock_by_location", "daily_order_counts", "late_arrival_report",
        "inventory_validity_intervals", "daily_net_sales", "stale_inventory_series", "cancelled_order_share", "demand_forecast_7d",
    ],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, name, scratch_dir):
    root = f"{data_root()}/odd"
    fn = getattr(jobs, name)
    kwargs = {"output_dir": scratch_dir} if "output_dir" in fn.__code__.co_varnames else {}
    in_utc = spark_bag(fn(spark, root, **kwargs))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = spark_bag(fn(spark, root, **kwargs))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def test_warehouse_gate_neither_shuffles_nor_repeats_the_report(spark):
    warehouse = DEFAULT_SETTINGS.warehouses[0]
    days = [dt.date(1969, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 2, 15), dt.date(2021, 3, 1)]
    rows = [(d, place, 7, n, "NYC") for d, n in zip(days, (1, 0, 2, None)) for place in (warehouse, "shop", "shop")]
    report = spark.createDataFrame([*rows, (days[0], warehouse, None, 1, "NYC")], "date date, inventory_location string, variant_id long, inventory_quantity long, msa string")
    gated = warehouse_gated_restock_report(report, DEFAULT_SETTINGS)
    assert spark_bag(gated) == spark_bag(report.where(F.col("date").isin(days[0], days[2]) & F.col("variant_id").isNotNull()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # as for a report whose warehouse rows are many
        plan = warehouse_gated_restock_report(report, DEFAULT_SETTINGS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
