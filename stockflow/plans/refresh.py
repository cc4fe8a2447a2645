"""Publishing runs: full refresh of the three reports, incremental refreshes, in-place
reloads, point-in-time rebuilds and the current-state order table.

Every table is published through :mod:`stockflow.sources.sinks`, so readers always
see a complete version and a stopped run can simply be started again.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import time as T
from stockflow.operators.history import deal_by_week
from stockflow.plans import inventory as I
from stockflow.plans.catalog import catalog_history_intervals, daily_catalog, merge_catalog_history
from stockflow.plans.orders import current_order_state
from stockflow.plans.pipeline import ReportPipeline
from stockflow.plans.reports import SCORECARD_COLUMNS
from stockflow.settings import Settings
from stockflow.sources.sinks import latest_version, publish, publish_parts, read_published, read_version, version_path
from stockflow.sources.tables import Sources

REPORT_TABLES = ("daily_location_inventory", "warehouse_restock", "score_card")


def refresh_all_reports(spark: SparkSession, sf_dir: str, root: str, settings: Settings) -> DataFrame:
    """Rebuild and publish the three report tables with one run time.

    Every call reads the sources anew, so rows that arrived since the last run count.
    The catalog and the columns of the daily inventory that the reports use are written once,
    shared, and removed at the end.
    Each table is published atomically; a stopped run is simply started again.  Returns
    (report, row_count) for the three tables.
    """
    p = ReportPipeline(Sources(spark, sf_dir), settings, staging_root=f"{root.rstrip('/')}/_staging", quarantine=True)
    daily = p.stage(p.daily_stock(), "daily_inventory")
    p.daily_catalog = p.stage(p.daily_catalog, "daily_catalog")
    version, locations = publish(p.location_restock_report(daily), root, REPORT_TABLES[0])
    location_report = spark.read.parquet(version_path(root, REPORT_TABLES[0], version))
    _, gated = publish(p.warehouse_gated_restock_report(location_report), root, REPORT_TABLES[1])
    _, scored = publish(p.market_scorecard(shop_stock=I.daily_shop_stock(daily)), root, REPORT_TABLES[2])
    p.finish()
    return spark.createDataFrame(list(zip(REPORT_TABLES, (locations, gated, scored))), "report string, row_count bigint")


def refresh_catalog_history(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """Bring the stored type-2 catalog history up to date with ``catalog``.

    A checksum of every catalog day is stored beside the history.  The first day that is
    new, gone or different from its checksum, be it an old day that got a later load, is
    where the history is cut off and built again.  The checksums are published after the
    history; a run stopped in between does the same work again.
    """
    row = F.xxhash64(*catalog.columns).cast("decimal(38,0)")
    days = catalog.groupBy("date").agg(F.sum(row).alias("checksum"))
    stored, known = read_published(spark, root, "catalog_history"), read_published(spark, root, "catalog_history_days")
    last_kept = None
    if stored is not None and known is not None:
        both = days.join(known.withColumnRenamed("checksum", "stored_checksum"), "date", "full")
        changed = both.where(~F.col("checksum").eqNullSafe(F.col("stored_checksum"))).agg(F.min("date")).first()[0]
        if changed is None:
            return stored
        last_kept = days.where(F.col("date") < F.lit(changed)).agg(F.max("date")).first()[0]
    if last_kept is None:
        history = catalog_history_intervals(catalog)
    else:
        kept = stored.where(F.col("valid_from") <= F.lit(last_kept))
        kept = kept.withColumn("valid_to", F.least("valid_to", F.lit(last_kept)))
        history = merge_catalog_history(kept, catalog, last_kept)
    publish(history, root, "catalog_history")
    publish(days, root, "catalog_history_days")
    return read_published(spark, root, "catalog_history")


def merge_catalog_load(spark: SparkSession, catalog_loads: DataFrame, root: str, settings: Settings, load_time: str | None = None) -> DataFrame:
    """Merge one catalog load (default: the newest) into the stored history and tell what it did.

    The history without the load is stored beside the merged one; each is brought up to date
    from its first changed day, so merging the same load again changes nothing.  ``change``
    is 'opened' for a version that the load began, 'extended' if it now lasts longer,
    'closed' if it was current before and no longer is, else 'kept'.
    """
    if load_time is None:
        load_time = catalog_loads.agg(F.max("load_date").cast("string")).first()[0]
    loaded = T.as_of_literal(load_time)
    before, after = (
        refresh_catalog_history(spark, daily_catalog(catalog_loads.where(rows), settings), f"{root.rstrip('/')}/{folder}")
        for rows, folder in ((F.col("load_date") < loaded, "before_load"), (F.col("load_date") <= loaded, "with_load"))
    )
    current_before, current = (F.lit(history.agg(F.max("valid_to")).first()[0]).cast("date") for history in (before, after))
    version = F.struct(*[c for c in after.columns if c != "valid_to"])  # equal also where attributes are NULL
    old = before.select(version.alias("_version"), F.col("valid_to").alias("_was_valid_to"))
    change = (
        F.when(F.col("_was_valid_to").isNull(), "opened")
        .when(F.col("valid_to") > F.col("_was_valid_to"), "extended")
        .when((F.col("_was_valid_to") == current_before) & (F.col("valid_to") != current), "closed")
        .otherwise("kept")
    )
    return after.withColumn("_version", version).join(old, "_version", "left").select(*after.columns, change.alias("change"))


def reload_table_in_place(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Replace all rows of catalog table ``table`` with ``df``, keeping its definition.

    A table that the catalog does not know is created (as Parquet at ``location``) first.
    Files that a lost catalog left there stay in place until the new rows replace them.
    Rows go into columns by position, as ``INSERT OVERWRITE`` does.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    df.write.insertInto(table, overwrite=True)
    return spark.table(table)


def incremental_scorecard_refresh(
    spark: SparkSession, sf_dir: str, root: str, settings: Settings, from_date: _dt.date
) -> DataFrame:
    """Replace the scorecard's dates from ``from_date`` on, keeping earlier dates.

    The scorecard is stored by date, and only the replaced dates are written.  Stock comes
    from the stored daily inventory, which is brought up to date first.  Of it, of the orders
    and of the catalog only the replaced dates and the trailing window before them are read.
    Without a stored scorecard the full table is built.
    """
    name, date = "score_card", F.col("date").cast("string")
    sources = Sources(spark, sf_dir)
    incremental_daily_inventory_refresh(spark, sources, root, settings)
    stock = latest_version(spark, root, "daily_inventory")
    stored = latest_version(spark, root, name)
    if stored is None:
        since, days = settings.sales_start, stock.parts
    else:
        since = from_date - _dt.timedelta(days=settings.trailing_days)
        days = [p for p in stock.parts if p.part >= since.isoformat()]
        sources = LoadedSince(spark, sf_dir, since)
    p = ReportPipeline(sources, settings)
    net_sales = p.net_sales_since(max(since, settings.sales_start))
    shop_stock = I.daily_shop_stock(read_version(spark, root, "daily_inventory", stock, days))
    fresh, kept = p.market_scorecard(shop_stock=shop_stock, net_sales=net_sales), []
    if stored is not None:
        fresh = fresh.where(F.col("date") >= F.lit(from_date))
        kept = [part for part in stored.parts or [] if part.part < from_date.isoformat()]
        if stored.parts is None:  # published as a whole so far
            earlier = read_version(spark, root, name, stored).where(F.col("date") < F.lit(from_date))
            fresh = fresh.unionByName(earlier.select(*SCORECARD_COLUMNS))
    publish_parts(fresh, root, name, date, kept, note=f"from {from_date.isoformat()}")
    return read_published(spark, root, name)


def _side_tables(sources: Sources) -> dict[str, list[str]]:
    """Row count and checksum of every table, besides the change log, that stock depends on."""
    names = ("product_variants", "products", "locations", "wrong_inventory_records", "inventory_backfill", "calendar_dates")
    found = {}
    for name in names:
        table = sources.table(name)
        row = F.xxhash64(*table.columns).cast("decimal(38,0)")
        found[name] = [str(x) for x in table.agg(F.count("*"), F.sum(row)).first()]
    return found


def _carried_day(calendar: DataFrame, first_changed: _dt.date | None, meta: dict) -> _dt.date | None:
    """The last report day that neither new rows nor the new run time can change, or None."""
    last_run = _dt.datetime.fromisoformat(meta["as_of"]).date()
    # Offsets move local days by less than one; intervals that were open at the last run grow.
    changed = min(d - _dt.timedelta(days=1) for d in (first_changed, last_run) if d is not None)
    return calendar.where(F.col("date") < F.lit(changed)).agg(F.max("date")).first()[0]


def incremental_daily_inventory_refresh(spark: SparkSession, sources: Sources, root: str, settings: Settings) -> DataFrame:
    """Bring a stored daily inventory table to ``settings.as_of``.

    The table is stored by day, with the greatest arrival time it has seen and its run time.
    Change rows that arrived since, late ones for old days included, tell the first day that
    can change.  The day before it holds the last update of every stock series; from there the
    series are carried on with the updates of later days.  So only the change log and the
    stored days from then on are read and written, and earlier days stay where they are.

    Without a stored table the full table is built.  Rows without an arrival time count as
    present in every run.  When a lookup, the wrong-record list, the backfill or the calendar
    has changed since, or the run time is an earlier one, everything is rebuilt.
    """
    name = "daily_inventory"
    p = ReportPipeline(sources, settings, staging_root=f"{root.rstrip('/')}/_staging")
    stored = latest_version(spark, root, name)
    meta = json.loads(stored.note) if stored is not None and stored.parts is not None else {}
    arrived = F.col("_sdc_received_at")
    seen = meta.get("watermark")
    new = p.valid_levels.where(arrived > F.lit(seen).cast("timestamp_ntz")) if seen else p.valid_levels
    watermark, first_changed = new.agg(F.max(arrived).cast("string"), F.min("update_day")).first()
    side_tables = _side_tables(sources)
    note = json.dumps({"watermark": watermark or seen, "as_of": settings.as_of, "side_tables": side_tables})

    carried_day = None
    if seen and meta["side_tables"] == side_tables and meta["as_of"] <= settings.as_of:
        carried_day = _carried_day(p.calendar, first_changed, meta)
    if carried_day is None:
        updates, calendar, kept = p.staged_updates(), p.calendar, []
    else:
        since = carried_day + _dt.timedelta(days=1)
        calendar = p.calendar.where(F.col("date") >= F.lit(since))
        kept = [part for part in stored.parts if part.part < since.isoformat()]
        held = read_version(spark, root, name, stored, [part for part in kept if part.part == carried_day.isoformat()])
        held = held.withColumn("inventory_update_local_timestamp", F.col("date").cast("timestamp_ntz")).select(*I.UPDATE_COLUMNS)
        updates = p.stage(held.unionByName(p.updates(since=since)), "inventory_updates")
    intervals = I.inventory_validity_intervals(updates, settings, with_update_text=True)
    # Intervals are shuffled, not the many more days that they cover.
    daily = I.daily_inventory(deal_by_week(intervals, calendar), calendar, settings)
    publish_parts(daily, root, name, F.col("date").cast("string"), kept, note, dealt=True)
    p.finish()
    return read_published(spark, root, name).drop(I.UPDATE_TEXT)


class LoadedSince(Sources):
    """Source tables with only those catalog loads that were made from a day on."""

    def __init__(self, spark: SparkSession, root: str, since: _dt.date):
        super().__init__(spark, root)
        self.since = since

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return df.where(F.col("load_date") >= F.lit(self.since).cast("timestamp_ntz")) if name == "catalog_loads" else df


# Arrival-time column of each source that grows over time.
ARRIVAL_COLUMNS = {
    "inventory_levels": "_sdc_received_at",
    "catalog_loads": "load_date",
    "wrong_inventory_records": "noted_at",
}


class ReceivedBy(Sources):
    """Source tables as they stood at a past run time: rows of the ``cut`` tables that
    had arrived by then.  Other tables are used whole.  Rows without an arrival time
    are left out, unless ``keep_unknown`` counts them as present from the start."""

    def __init__(
        self, spark: SparkSession, root: str, as_of: str, cut: tuple = tuple(ARRIVAL_COLUMNS), keep_unknown: bool = False
    ):
        super().__init__(spark, root)
        self.as_of = as_of
        self.cut = cut
        self.keep_unknown = keep_unknown

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name in self.cut:
            arrived = F.col(ARRIVAL_COLUMNS[name]) <= T.as_of_literal(self.as_of)
            if self.keep_unknown:
                arrived = arrived | F.col(ARRIVAL_COLUMNS[name]).isNull()
            return df.where(arrived)
        return df


def point_in_time_location_report(spark: SparkSession, sf_dir: str, settings: Settings, staging_root: str | None = None) -> DataFrame:
    """The location restock report as it would have been built at ``settings.as_of``."""
    p = ReportPipeline(ReceivedBy(spark, sf_dir, settings.as_of), settings, staging_root=staging_root)
    return p.location_restock_report()


def merge_order_versions(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch of replicated order rows into the stored current-state table.

    The merge keeps, per order id, the row ranked highest by
    :func:`~stockflow.plans.orders.current_order_state`; that ranking is a maximum,
    so batches merged in any order, or twice, give the same table.
    """
    stored = read_published(spark, root, "orders_current")
    rows = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
    publish(current_order_state(rows), root, "orders_current")
    return read_published(spark, root, "orders_current")
