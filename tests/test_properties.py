"""Laws of the reports: sub-bags, and independence from input order and partitioning."""


from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.plans.pipeline import ReportPipeline
from stockflow.sources.tables import Sources
from tests.conftest import data_root
from tests.helpers import spark_bag


class Shuffled(Sources):
    """The same tables, each spread over several partitions in a random row order."""

    def table(self, name):
        return super().table(name).repartition(7).orderBy(F.rand(11))


def test_warehouse_report_is_a_sub_bag_of_the_location_report(spark):
    p = jobs.pipeline(spark, f"{data_root()}/odd")
    location = spark_bag(p.location_restock_report())
    gated = spark_bag(p.warehouse_gated_restock_report())
    assert not (gated - location)
    assert sum(gated.values()) <= sum(location.values())


def test_reports_do_not_depend_on_input_order_or_partitioning(spark, scratch_dir):
    root = f"{data_root()}/odd"
    plain = jobs.pipeline(spark, root)
    shuffled = ReportPipeline(Shuffled(spark, root), plain.settings, staging_root=scratch_dir)
    for stage in ("location_restock_report", "market_scorecard", "daily_inventory"):
        assert spark_bag(getattr(shuffled, stage)()) == spark_bag(getattr(plain, stage)()), stage
    assert spark_bag(shuffled.daily_net_sales) == spark_bag(plain.daily_net_sales)


def test_quarantine_and_valid_rows_partition_the_log_for_every_table_size(spark):
    for which in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_root()}/{which}"
        p = jobs.pipeline(spark, root)
        total = Sources(spark, root).inventory_levels.count()
        assert p.valid_levels.count() + p.rejected_levels.count() == total


def test_daily_inventory_rows_equal_clipped_interval_lengths(spark):
    p = jobs.pipeline(spark, f"{data_root()}/odd")
    calendar = p.calendar.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    intervals = p.intervals().where("start_date <= end_date")
    days = intervals.select(
        F.greatest("start_date", F.lit(calendar.lo)).alias("a"), F.least("end_date", F.lit(calendar.hi)).alias("b")
    ).where("a <= b").select(F.sum(F.date_diff("b", "a") + 1)).first()[0]
    assert p.daily_inventory().count() == days


def test_scorecard_with_unattributed_is_the_scorecard_plus_the_grid(spark):
    root = f"{data_root()}/odd"
    got = jobs.scorecard_with_unattributed(spark, root)
    base = got.where("location_code is null").drop("location_code")
    assert spark_bag(base) == spark_bag(jobs.pipeline(spark, root).market_scorecard().select(*base.columns))
    # the placeholder rows, rebuilt in plain Python from the grid and the unattributed sales
    sales = {(r.local_order_date, r.variant_id): r.sku_sales_quantity for r in jobs.unattributed_net_sales(spark, root).collect()}
    grid = [(r.date, r.variant_id) for r in jobs.date_variant_grid(spark, root).collect()]
    expected = sorted(((d, v, sales.get((d, v), 0)) for d, v in grid), key=repr)
    extra = got.where("location_code = 'MIA-blanks'").select("date", "variant_id", "sku_sales_quantity").collect()
    assert sorted((tuple(r) for r in extra), key=repr) == expected
    assert got.where("location_code = 'MIA-blanks' and inventory_quantity is not null").count() == 0
