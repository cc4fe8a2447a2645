"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the source tables it needs with their declared schemas, builds its
stage through :class:`~stockflow.plans.pipeline.ReportPipeline` and returns a
DataFrame.  Jobs that publish a table return the rows of the published version.
``as_of`` is the UTC run time (``yyyy-MM-dd HH:mm:ss``); ``output_dir`` is where
tables are published (default: a folder under the cluster's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import analytics as A
from stockflow.plans import baskets as B
from stockflow.plans import catalog as C
from stockflow.plans import diagnostics as D
from stockflow.plans import inventory as I
from stockflow.plans import forecast as FC
from stockflow.plans import orders as O
from stockflow.plans import products as PR
from stockflow.plans import quality_model as QM
from stockflow.plans import refresh as RF
from stockflow.plans import sales as SL
from stockflow.plans import shelves as SH
from stockflow.plans import stockouts as SO
from stockflow.plans.pipeline import ReportPipeline
from stockflow.settings import DEFAULT_SETTINGS, Settings
from stockflow.sources.sinks import latest_version, new_version, publish, version_path, workspace
from stockflow.sources.schemas import SOURCE_TABLES
from stockflow.sources.tables import Sources
from stockflow.streaming import jobs as ST


def pipeline(
    spark: SparkSession,
    sf_dir: str,
    as_of: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    staging_root: str | None = None,
    quarantine: bool = False,
) -> ReportPipeline:
    """The stages of one run; intermediates are staged under ``staging_root`` (default:
    a staging folder in the workspace)."""
    staging = staging_root or workspace(spark, "staging")
    return ReportPipeline(Sources(spark, sf_dir), settings.with_as_of(as_of), staging_root=staging, quarantine=quarantine)


def _out(spark: SparkSession, output_dir: str | None, sf_dir: str | None = None) -> str:
    """Where a job publishes: ``output_dir``, else a workspace folder of its own for
    each source folder, so stored state of one dataset never mixes with another's."""
    if output_dir:
        return output_dir
    # Only a local path depends on the working directory; an address of a store does not.
    source = sf_dir.rstrip("/") if sf_dir and "://" in sf_dir else os.path.abspath(sf_dir or "shared")
    source_key = hashlib.sha256(source.encode()).hexdigest()[:16]
    return workspace(spark, "tables", source_key)


def _publish_and_read(df: DataFrame, root: str, name: str, note: str = "") -> DataFrame:
    """Publish ``df`` and return the rows of the version just published."""
    version, _ = publish(df, root, name, note=note)
    return df.sparkSession.read.parquet(version_path(root, name, version))


# --- stock history ---------------------------------------------------------------


def load_inventory_levels(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate and parse the raw change log: rows with a malformed update time are
    written to a quarantine folder, the valid rows are returned with the parsed
    offset, local update time and update day."""
    p = pipeline(spark, sf_dir, staging_root=_out(spark, output_dir, sf_dir), quarantine=True)
    return p.valid_levels


def corrected_inventory_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last update per item, location and day, named, corrected and backfilled."""
    return pipeline(spark, sf_dir).updates()


def inventory_validity_intervals(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Each corrected update with the interval during which it held."""
    return pipeline(spark, sf_dir, as_of).intervals()


def report_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report days with weekday names."""
    return pipeline(spark, sf_dir).calendar


def daily_inventory(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Stock per report day, location and variant."""
    return pipeline(spark, sf_dir, as_of).daily_inventory()


def daily_shop_stock(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Total stock per day, shop and variant."""
    return pipeline(spark, sf_dir, as_of).daily_shop_stock()


# --- catalog -------------------------------------------------------------------------


def daily_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each day's market catalog from that day's last load."""
    return pipeline(spark, sf_dir).daily_catalog


# --- sales ---------------------------------------------------------------------------


def sales_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sold and refunded units per joined order line of uncancelled orders."""
    return pipeline(spark, sf_dir).sales_lines


def daily_net_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net units per order day, shop and variant."""
    return pipeline(spark, sf_dir).daily_net_sales


# --- reports -------------------------------------------------------------------------


def location_restock_report(
    spark: SparkSession, sf_dir: str, as_of: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the daily location inventory table (restock per location)."""
    root = _out(spark, output_dir, sf_dir)
    p = pipeline(spark, sf_dir, as_of, staging_root=root, quarantine=True)
    report = _publish_and_read(p.location_restock_report(), root, "daily_location_inventory", p.settings.as_of)
    p.finish()
    return report


def warehouse_gated_restock_report(
    spark: SparkSession, sf_dir: str, as_of: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Build the location report, publish it, and publish the warehouse-gated report from it."""
    root = _out(spark, output_dir, sf_dir)
    p = pipeline(spark, sf_dir, as_of, staging_root=root, quarantine=True)
    location = _publish_and_read(p.location_restock_report(), root, "daily_location_inventory", p.settings.as_of)
    p.finish()
    return _publish_and_read(p.warehouse_gated_restock_report(location), root, "warehouse_restock", p.settings.as_of)


def stock_sales_catalog(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Daily shop stock with net sales and catalog categories."""
    return pipeline(spark, sf_dir, as_of).stock_sales_catalog()


def market_scorecard(
    spark: SparkSession, sf_dir: str, as_of: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the market scorecard."""
    root = _out(spark, output_dir, sf_dir)
    p = pipeline(spark, sf_dir, as_of, staging_root=root, quarantine=True)
    report = _publish_and_read(p.market_scorecard(), root, "score_card", p.settings.as_of)
    p.finish()
    return report


def market_scorecard_drop_unmatched_locations(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Scorecard that leaves out stock of excluded, unnamed or unknown locations."""
    return pipeline(spark, sf_dir, as_of).market_scorecard(drop_unmatched_locations=True)


def market_scorecard_dedupe_keys(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Scorecard with one row per day, market and variant."""
    return pipeline(spark, sf_dir, as_of).market_scorecard(dedupe_keys=True)


# --- diagnostics ---------------------------------------------------------------------


def current_stock_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest stock of every item at every location, by true update instant."""
    return D.current_stock_by_location(pipeline(spark, sf_dir).valid_levels)


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late-arriving change rows per update day and shop."""
    return D.late_arrival_report(pipeline(spark, sf_dir).valid_levels)


def stockout_days(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Tracked days and stock-out days per named location and variant."""
    return D.stockout_days(pipeline(spark, sf_dir, as_of).daily_stock())


def stockout_episodes(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Each stock-out of a selling location, with the days on which it could have been refilled."""
    p = pipeline(spark, sf_dir, as_of)
    return SO.stockout_episodes(p.daily_stock(), p.settings)


def stockout_lost_sales(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Estimated units not sold per location and variant because of stock-outs."""
    p = pipeline(spark, sf_dir, as_of)
    return SO.stockout_lost_sales(p.daily_stock(), _located_lines(p))


def negative_stock_alerts(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Days with negative stock at a named location."""
    return D.negative_stock_alerts(pipeline(spark, sf_dir, as_of).daily_stock())


def stale_inventory_series(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Stock series without an update for at least the stale-days setting."""
    p = pipeline(spark, sf_dir, as_of)
    return D.stale_inventory_series(p.updates(product_text=False), p.settings)


def inventory_update_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change in stock at each corrected update."""
    return D.inventory_update_deltas(pipeline(spark, sf_dir).updates(product_text=False))


def unmatched_stock_rows(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Stock rows that the catalog join drops, per day and market."""
    p = pipeline(spark, sf_dir, as_of)
    return D.unmatched_stock_rows(p.daily_stock(), p.daily_catalog)


def unmatched_sales(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Net sales that never reach the scorecard, per day and shop."""
    p = pipeline(spark, sf_dir, as_of)
    return D.unmatched_sales(p.daily_net_sales, p.daily_shop_stock())


def market_code_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locations whose name market differs from their shop market."""
    p = pipeline(spark, sf_dir)
    return D.market_code_conflicts(p.sources.locations, p.settings)


def conflicting_catalog_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily catalog keys held more than once."""
    return D.conflicting_catalog_keys(pipeline(spark, sf_dir).daily_catalog)


def days_without_catalog_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report days without any catalog row."""
    p = pipeline(spark, sf_dir)
    return D.days_without_catalog_load(p.calendar, p.daily_catalog)


def source_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row, distinct-row and NULL-first-column counts of every source table."""
    s = Sources(spark, sf_dir)
    return D.source_quality_counts({name: s.table(name) for name in SOURCE_TABLES})


# --- analytics -----------------------------------------------------------------------


def restock_totals_by_market(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Units each market must send per day and variant."""
    p = pipeline(spark, sf_dir, as_of)
    return A.restock_totals_by_market(p.location_restock_report(), p.settings)


def warehouse_pick_list(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Units to pick in each market warehouse for every selling location."""
    p = pipeline(spark, sf_dir, as_of)
    daily = p.daily_stock()
    return A.warehouse_pick_list(p.location_restock_report(daily), daily, p.settings)


def warehouse_shortfall(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Restock demand the market warehouse cannot cover."""
    p = pipeline(spark, sf_dir, as_of)
    daily = p.daily_stock()
    totals = A.restock_totals_by_market(p.location_restock_report(daily), p.settings)
    return A.warehouse_shortfall(totals, daily, p.settings)


def overstock_by_location(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Variants above their shelf plan per day and location."""
    return A.overstock_by_location(pipeline(spark, sf_dir, as_of).location_restock_report())


def location_transfer_plan(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Units to move between selling locations of one market, from full shelves to those with gaps."""
    p = pipeline(spark, sf_dir, as_of)
    return SH.location_transfer_plan(p.location_restock_report(), p.settings)


def on_shelf_availability(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Share of each market's selling locations that have a catalog variant in stock, per day."""
    p = pipeline(spark, sf_dir, as_of)
    return SH.on_shelf_availability(p.daily_stock(), p.daily_catalog, p.settings)


def stock_age(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Arrival day and age of the units now on hand at each location, if the oldest sell first."""
    p = pipeline(spark, sf_dir, as_of)
    return SH.stock_age(p.updates(product_text=False), p.settings)


def whole_bin_restock(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Restock in whole bins per location report row."""
    return A.whole_bin_restock_report(pipeline(spark, sf_dir, as_of).location_restock_report())


def days_of_supply_by_market(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Days of supply per scorecard row."""
    p = pipeline(spark, sf_dir, as_of)
    return A.days_of_supply_by_market(p.market_scorecard(), p.settings)


def days_of_supply_by_location(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Days of supply per day, location and variant from the location's own sales."""
    p = pipeline(spark, sf_dir, as_of)
    s = p.sources
    located = O.located_sales_lines(s.shop_orders, s.order_line_items, s.refund_line_items, s.locations, p.settings)
    return A.days_of_supply_by_location(p.daily_stock(), located, p.settings)


def weekly_market_rollup(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Weekly scorecard rollup per market and macro category."""
    return A.weekly_market_rollup(pipeline(spark, sf_dir, as_of).market_scorecard())


def category_sales_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily net units per market and macro category."""
    p = pipeline(spark, sf_dir)
    return A.category_sales_by_market(p.daily_net_sales, p.daily_catalog, p.settings)


def stock_sales_reconciliation(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Implied receipts per day, shop and variant."""
    p = pipeline(spark, sf_dir, as_of)
    return A.stock_sales_reconciliation(p.daily_shop_stock(), p.daily_net_sales)


def daily_sales_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders, sales value and refunded value per order day and shop."""
    p = pipeline(spark, sf_dir)
    return SL.daily_sales_value(p.sources.shop_orders, p.sources.order_line_items, p.sources.refund_line_items, p.settings)


def refund_rate_by_variant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Units sold, refunded and the refund rate per variant."""
    return A.refund_rate_by_variant(pipeline(spark, sf_dir).sales_lines)


def variants_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of variants bought in one order, and how much more often than by chance."""
    p = pipeline(spark, sf_dir)
    baskets = B.baskets(p.sources.shop_orders, p.sources.order_line_items, p.settings)
    return B.variants_bought_together(p.stage(baskets, "baskets"))


def cancelled_order_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and cancelled share per shop and order day."""
    p = pipeline(spark, sf_dir)
    return A.cancelled_order_share(p.sources.shop_orders, p.settings)


def top_variants_per_market_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten best-selling variants per market and week."""
    p = pipeline(spark, sf_dir)
    return A.top_variants_per_market_week(p.daily_net_sales, p.settings)


def trailing_sales_custom_window(spark: SparkSession, sf_dir: str, window_days: int = 28) -> DataFrame:
    """Net units with a trailing sum over a chosen number of previous days."""
    p = pipeline(spark, sf_dir)
    return A.trailing_sales_custom_window(p.daily_net_sales, p.settings, window_days)


def approx_distinct_in_stock(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Approximate distinct in-stock variants per day and market."""
    return A.approx_distinct_in_stock(pipeline(spark, sf_dir, as_of).daily_stock())


def approx_stock_quantiles(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of stock per day and market."""
    return A.approx_stock_quantiles(pipeline(spark, sf_dir, as_of).daily_stock())


def approx_distinct_variants_sold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct variants sold per shop and week."""
    return A.approx_distinct_variants_sold(pipeline(spark, sf_dir).daily_net_sales)


def daily_net_sales_refunds_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net units with each line's refunds summed before the join."""
    p = pipeline(spark, sf_dir)
    s = p.sources
    return SL.daily_net_sales_refunds_first(s.shop_orders, s.order_line_items, s.refund_line_items, p.settings)


# --- orders --------------------------------------------------------------------------


def reassigned_order_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order rows with the location they are credited to."""
    p = pipeline(spark, sf_dir)
    return O.reassigned_order_locations(p.sources.shop_orders, p.sources.locations, p.settings)


def daily_order_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders per Eastern day and credited location."""
    p = pipeline(spark, sf_dir)
    return O.daily_order_counts(p.sources.shop_orders, p.sources.locations, p.settings)


def trailing_order_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders per location over the eight days ending on each order day."""
    p = pipeline(spark, sf_dir)
    return O.trailing_order_counts(O.daily_order_counts(p.sources.shop_orders, p.sources.locations, p.settings), p.settings)


def sorted_daily_order_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily order counts in a fixed ascending order."""
    return O.sorted_daily_order_counts(daily_order_counts(spark, sf_dir))


def _located_lines(p: ReportPipeline) -> DataFrame:
    s = p.sources
    return O.located_sales_lines(s.shop_orders, s.order_line_items, s.refund_line_items, s.locations, p.settings)


def unattributed_net_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Net units per day and variant of orders without a selling location."""
    return O.unattributed_net_sales(_located_lines(pipeline(spark, sf_dir)))


def date_variant_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report days crossed with the variants that had unattributed sales."""
    p = pipeline(spark, sf_dir)
    return O.date_variant_grid(p.calendar, O.unattributed_net_sales(_located_lines(p)))


def scorecard_with_unattributed(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Scorecard plus placeholder rows for sales without a selling location."""
    p = pipeline(spark, sf_dir, as_of)
    unattributed = O.unattributed_net_sales(_located_lines(p))
    grid = O.date_variant_grid(p.calendar, unattributed)
    return O.scorecard_with_unattributed(p.market_scorecard(), grid, unattributed, p.settings)


# --- catalog history and product identity ---------------------------------------------


def catalog_attribute_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a variant's shelf plan in a market changed."""
    return C.catalog_attribute_changes(pipeline(spark, sf_dir).daily_catalog)


def repaired_catalog_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog rows that name no variant, with the variant that they stand for."""
    p = pipeline(spark, sf_dir)
    nameless = C.rows_without_variant(p.sources.catalog_loads, p.settings)
    return C.repaired_catalog_rows(nameless, p.stage(p.daily_catalog, "daily_catalog"))


def catalog_history_intervals(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Maintain the stored type-2 history of catalog attributes per variant and market:
    built in full the first time, afterwards rebuilt from the first catalog day that has
    changed.  Returns the stored history."""
    return RF.refresh_catalog_history(spark, pipeline(spark, sf_dir).daily_catalog, _out(spark, output_dir, sf_dir))


def catalog_history_merge(spark: SparkSession, sf_dir: str, load_time: str | None = None, output_dir: str | None = None) -> DataFrame:
    """The stored catalog history after merging one load, with what the load changed."""
    root = f"{_out(spark, output_dir, sf_dir)}/catalog_merge"
    return RF.merge_catalog_load(spark, Sources(spark, sf_dir).catalog_loads, root, DEFAULT_SETTINGS, load_time)


def compact_inventory_intervals(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """Stock history with touching ranges of equal quantity merged."""
    return I.compact_inventory_intervals(pipeline(spark, sf_dir, as_of).intervals(product_text=False))


def sku_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Variants grouped into one product through shared SKU or stock item."""
    return PR.sku_identity_groups(Sources(spark, sf_dir).product_variants)


# --- publishing runs -----------------------------------------------------------------


def refresh_all_reports(spark: SparkSession, sf_dir: str, as_of: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Rebuild the three report tables with one run time; returns their row counts."""
    settings = DEFAULT_SETTINGS.with_as_of(as_of)
    return RF.refresh_all_reports(spark, sf_dir, _out(spark, output_dir, sf_dir), settings)


def reload_scorecard_in_place(
    spark: SparkSession, sf_dir: str, as_of: str | None = None, table: str = "score_card", output_dir: str | None = None
) -> DataFrame:
    """Replace all rows of the catalog table ``table`` with a fresh scorecard, keeping
    its definition (created on first use)."""
    location = f"{_out(spark, output_dir, sf_dir)}/catalog/{table}"
    p = pipeline(spark, sf_dir, as_of)
    reloaded = RF.reload_table_in_place(spark, p.market_scorecard(), table, location)
    p.finish()
    return reloaded


def incremental_scorecard_refresh(
    spark: SparkSession, sf_dir: str, from_date=None, as_of: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored scorecard from ``from_date`` on (default: two weeks before
    the run date); builds the full table first when none is stored."""
    settings = DEFAULT_SETTINGS.with_as_of(as_of)
    root = _out(spark, output_dir, sf_dir)
    if from_date is None:
        from_date = _dt.datetime.fromisoformat(settings.as_of).date() - _dt.timedelta(days=14)
    return RF.incremental_scorecard_refresh(spark, sf_dir, root, settings, from_date)


def incremental_daily_inventory_refresh(
    spark: SparkSession,
    sf_dir: str,
    as_of: str | None = None,
    previous_as_of: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Bring the stored daily inventory to ``as_of`` from the change rows that arrived
    since its watermark.  With nothing stored, the table is first built as it stood at
    ``previous_as_of`` (default: two weeks earlier), from the rows received by then."""
    settings = DEFAULT_SETTINGS.with_as_of(as_of)
    root = _out(spark, output_dir, sf_dir)
    if latest_version(spark, root, "daily_inventory") is None:
        earlier = previous_as_of or (_dt.datetime.fromisoformat(settings.as_of) - _dt.timedelta(days=14)).strftime("%Y-%m-%d %H:%M:%S")
        then = RF.ReceivedBy(spark, sf_dir, earlier, cut=("inventory_levels",), keep_unknown=True)
        RF.incremental_daily_inventory_refresh(spark, then, root, settings.with_as_of(earlier))
    return RF.incremental_daily_inventory_refresh(spark, Sources(spark, sf_dir), root, settings)


def point_in_time_location_report(spark: SparkSession, sf_dir: str, as_of: str | None = None) -> DataFrame:
    """The location restock report as it stood at ``as_of``, from rows received by then."""
    return RF.point_in_time_location_report(spark, sf_dir, DEFAULT_SETTINGS.with_as_of(as_of), workspace(spark, "staging"))


def upsert_orders_current_state(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the replicated order rows into the stored one-row-per-order table."""
    return RF.merge_order_versions(spark, Sources(spark, sf_dir).shop_orders, _out(spark, output_dir, sf_dir))


# --- streaming -----------------------------------------------------------------------


def _stream_root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or workspace(spark, "streams", name, new_version())


def streaming_current_stock(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest stock per location and item, maintained from the change log as a stream."""
    return ST.streaming_current_stock(spark, sf_dir, _stream_root(spark, output_dir, "current_stock"))


def streaming_restock_needs(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Units that selling locations lack of their shelf plans, maintained from the change log as a stream."""
    return ST.streaming_restock_needs(spark, sf_dir, _stream_root(spark, output_dir, "restock_needs"))


def streaming_low_stock_alerts(spark: SparkSession, sf_dir: str, threshold: int = 0, output_dir: str | None = None) -> DataFrame:
    """Low-stock alerts maintained from the change log as a stream."""
    return ST.streaming_low_stock_alerts(spark, sf_dir, _stream_root(spark, output_dir, "low_stock_alerts"), threshold)


def streaming_daily_net_sales(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Net units per day, shop and variant maintained from three streams."""
    return ST.streaming_daily_net_sales(spark, sf_dir, _stream_root(spark, output_dir, "daily_net_sales"))


def streaming_shop_order_counts(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Live uncancelled order counts per shop and day, maintained from the order stream."""
    return ST.streaming_shop_order_counts(spark, sf_dir, _stream_root(spark, output_dir, "shop_order_counts"))


# --- models --------------------------------------------------------------------------


def demand_forecast_7d(spark: SparkSession, sf_dir: str, cutoff=None) -> DataFrame:
    """Seven-day forecast of net units per market and variant after ``cutoff``
    (default: the last order day in the data)."""
    p = pipeline(spark, sf_dir)
    daily = FC.market_daily_units(p.daily_net_sales, p.settings)
    cutoff = cutoff or FC.last_sales_day(daily)
    if cutoff is None:  # nothing was ever sold
        return spark.createDataFrame([], "msa string, variant_id bigint, forecast_date date, forecast_units double")
    return FC.demand_forecast(daily, p.daily_catalog, cutoff)


def demand_forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of the demand forecast on past weeks in each market, against repeating the week before."""
    p = pipeline(spark, sf_dir)
    return FC.forecast_backtest(p.stage(FC.market_daily_units(p.daily_net_sales, p.settings), "market_units"))


def bad_record_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid stock update scored for the chance that it is wrong."""
    p = pipeline(spark, sf_dir)
    s = p.sources
    labelled = QM.labelled_updates(p.valid_levels, s.product_variants, s.locations, s.wrong_inventory_records, p.settings)
    scores, _ = QM.bad_record_scores(p.stage(labelled, "labelled_updates"))
    return scores
