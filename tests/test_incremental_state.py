"""Stored tables that are brought up to date: they equal a full build, and only what changed is written."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators.history import deal_by_week, expand_to_days
from stockflow.plans import inventory, refresh
from stockflow.plans.pipeline import ReportPipeline
from stockflow.settings import DEFAULT_SETTINGS
from stockflow.sources.sinks import (
    RunFolders,
    latest_version,
    publish,
    publish_parts,
    published_versions,
    read_published,
    superseded_folders,
)
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import Sources
from tests.conftest import data_root
from tests.helpers import calendar_rows, spark_bag, write_sources


def test_new_version_reuses_unchanged_partitions(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", None)], "p string, v int")
    publish_parts(rows, scratch_dir, "t", F.col("p"))
    first = latest_version(spark, scratch_dir, "t")
    assert [(p.part, p.row_count) for p in first.parts] == [("a", 2), ("b", 1), ("c", 1)]
    reader = read_published(spark, scratch_dir, "t")
    kept = [p for p in first.parts if p.part != "b"]
    version, count = publish_parts(spark.createDataFrame([("b", 9), ("d", 4)], rows.schema), scratch_dir, "t", F.col("p"), kept)
    assert count == 5
    assert spark_bag(read_published(spark, scratch_dir, "t")) == {("a", 1): 1, ("a", 2): 1, ("b", 9): 1, ("c", None): 1, ("d", 4): 1}
    assert spark_bag(reader) == spark_bag(rows)  # a reader of the version before still sees it whole
    second = latest_version(spark, scratch_dir, "t")
    assert [p.part for p in second.parts if p.folder.startswith(version)] == ["b", "d"]
    old = [r.folder for r in superseded_folders(spark, scratch_dir, "t").collect()]
    assert len(old) == 1 and old[0].endswith(f"{first.version}/_part=b")
    assert superseded_folders(spark, scratch_dir, "t", keep_versions=2).count() == 0


def test_partitioned_and_whole_versions_may_follow_each_other(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "p string, v int")
    publish(rows, scratch_dir, "t")
    publish_parts(rows.limit(0), scratch_dir, "t", F.col("p"))
    assert read_published(spark, scratch_dir, "t").collect() == []
    assert read_published(spark, scratch_dir, "t").schema == rows.schema
    publish(rows, scratch_dir, "t")
    assert read_published(spark, scratch_dir, "t").count() == 2
    assert published_versions(spark, scratch_dir, "t").count() == 3
    # The empty version has no folder of its own; the whole version before it has.
    assert superseded_folders(spark, scratch_dir, "t").count() == 1


def test_scorecard_refresh_writes_only_the_replaced_days(spark, scratch_dir):
    root = f"{data_root()}/odd"
    jobs.incremental_scorecard_refresh(spark, root, output_dir=scratch_dir)
    got = jobs.incremental_scorecard_refresh(spark, root, from_date=dt.date(2021, 3, 18), output_dir=scratch_dir)
    last = latest_version(spark, scratch_dir, "score_card")
    written = [p.part for p in last.parts if p.folder.startswith(last.version)]
    assert written == [f"2021-03-{day}" for day in range(18, 32)] + ["2021-04-01"]
    assert len(last.parts) > 150
    assert spark_bag(got) == spark_bag(jobs.pipeline(spark, root).market_scorecard())


def _log(*rows):
    """Change rows as (update time, quantity, arrival day of September[, item])."""
    return [
        {"updated_at": text, "inventory_item_id": item[0] if item else 21, "location_id": 31, "available": n, "current_indicator": "N",
         "schema_src": "shop_ny", "_sdc_received_at": dt.datetime(2020, 9, arrived, 12)}
        for text, n, arrived, *item in rows
    ]


def test_stock_is_carried_on_from_the_last_unchanged_day(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    write_sources(spark, source, {
        "calendar_dates": calendar_rows("2020-09-07", "2020-10-05"),
        "product_variants": [{"_sdc_source_key_id": 1, "id": 11, "inventory_item_id": 21, "sku": "a"}],
        "products": [{"id": 1, "title": "Tea", "product_type": "drink"}],
        "locations": [{"id": 31, "name": "NYC-001-GV01", "schema_src": "shop_ny"}],
    })
    steps = [
        # (run on a day of September, change rows that arrived since, first day written)
        (15, [("2020-09-08T12:00:00-04:00", 5, 8), ("2020-09-10T01:00:00-04:00", 4, 10), ("2020-09-14T03:00:00-04:00", 3, 14)], 9),
        (18, [], 14),
        # One update replaces the day's last one, whose local day was the day before.
        (19, [("2020-09-14T23:30:00-04:00", 8, 18), ("2020-09-18T10:00:00-04:00", 9, 18)], 13),
        # A late update of an old day, and one of an item that was never seen.
        (20, [("2020-09-11T02:00:00-04:00", 7, 19), ("2020-09-12T12:00:00-04:00", 7, 19, 99)], 10),
        # Older than the report days: nothing stored is left to carry on.
        (21, [("2020-09-02T12:00:00-04:00", 7, 20)], 9),
    ]
    log = []
    for day, arrived, since in steps:
        log += _log(*arrived)
        levels = spark.createDataFrame([tuple(r[c] for c in SCHEMAS["inventory_levels"].fieldNames()) for r in log], SCHEMAS["inventory_levels"])
        levels.coalesce(1).write.mode("overwrite").parquet(f"{source}/inventory_levels.parquet")
        sources, settings = Sources(spark, source), DEFAULT_SETTINGS.with_as_of(f"2020-09-{day} 12:00:00")
        got = refresh.incremental_daily_inventory_refresh(spark, sources, out, settings)
        assert spark_bag(got) == spark_bag(ReportPipeline(sources, settings).daily_inventory())
        last = latest_version(spark, out, "daily_inventory")
        assert min(p.part for p in last.parts if p.folder.startswith(last.version)) == f"2020-09-{since:02}"


def test_intervals_are_dealt_by_week_not_by_day(spark):
    calendar = spark.sql("SELECT explode(sequence(DATE'2020-09-09', DATE'2020-12-31')) AS date")
    day = dt.date
    held = [("a", day(2020, 9, 1), day(2020, 10, 6)), ("b", day(2020, 12, 30), day(2021, 3, 1)), ("c", day(2020, 10, 2), day(2020, 10, 1)),
            ("d", day(2020, 8, 1), day(2020, 9, 8)), ("e", None, day(2020, 10, 1)), ("f", day(2020, 11, 5), day(2020, 11, 5))]
    intervals = spark.createDataFrame(held, "k string, start_date date, end_date date")
    pieces = deal_by_week(intervals, calendar)
    assert {r["k"]: r["count"] for r in pieces.groupBy("k").count().collect()} == {"a": 5, "b": 2, "f": 1}  # of 31 days
    days = ("k", "date")
    assert spark_bag(expand_to_days(pieces, calendar).select(*days)) == spark_bag(expand_to_days(intervals, calendar).select(*days))
    assert deal_by_week(intervals, calendar.limit(0)).count() == len(held)


def test_shop_stock_from_interval_changes_equals_summing_every_day(spark):
    p = jobs.pipeline(spark, f"{data_root()}/odd")
    intervals = p.intervals(product_text=False)
    assert intervals.where("inventory_quantity is null").count() > 0
    by_day = inventory.daily_shop_stock(inventory.daily_inventory(intervals, p.calendar, p.settings))
    assert spark_bag(inventory.shop_stock_from_intervals(intervals, p.calendar)) == spark_bag(by_day)
    assert inventory.shop_stock_from_intervals(intervals, p.calendar.limit(0)).collect() == []


def test_reload_after_the_catalog_lost_the_table(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    table, location = "reload_lost_table", f"{scratch_dir}/kept"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    refresh.reload_table_in_place(spark, rows, table, location)
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    assert spark.read.parquet(location).count() == 2
    reloaded = refresh.reload_table_in_place(spark, rows.where("k = 1"), table, location)
    assert [tuple(r) for r in reloaded.collect()] == [(1, "a")]


def test_finished_runs_leave_no_staged_tables(spark, scratch_dir, tmp_path):
    folders = RunFolders(spark, str(tmp_path / "staged"))
    assert folders.write(spark.range(3), "numbers").count() == 3
    folders.remove()
    assert not list((tmp_path / "staged").rglob("*.parquet"))
    root = f"{data_root()}/sf0.001"
    jobs.refresh_all_reports(spark, root, output_dir=str(tmp_path))
    jobs.incremental_daily_inventory_refresh(spark, root, output_dir=str(tmp_path))
    staged = {p.relative_to(tmp_path / "_staging").parts[0] for p in (tmp_path / "_staging").rglob("*.parquet")}
    assert staged <= {"quarantine"}
