"""All report stages of one run, built lazily from the source tables.

``ReportPipeline`` wires the plan functions together the way the reports need them,
so each job asks for the stage it returns and every stage is built once per run.

    levels, variants, products,
    locations, corrections ─► updates ─► intervals ─┐
    calendar ──────────────► report calendar ───────┴► daily inventory ─┬► location report ─► warehouse report
    catalog loads ─────────► daily catalog ──────────────────────────────┤
    orders, lines, refunds ─► sales lines ─► net sales ─► stock, sales and catalog ─► scorecard
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.plans import catalog as C
from stockflow.plans import inventory as I
from stockflow.plans import reports as R
from stockflow.plans import sales as S
from stockflow.settings import DEFAULT_SETTINGS, Settings
from stockflow.sources.sinks import RunFolders, new_version
from stockflow.sources.tables import Sources


class ReportPipeline:
    """Stages of one report run over ``sources`` with one ``settings`` (and run time).

    With ``staging_root`` the corrected stock updates, which several later steps read,
    are written there once as an intermediate table instead of being recomputed from
    the raw change log by each reader.  With ``quarantine`` as well, change rows with a
    malformed update time are written to a quarantine folder there.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULT_SETTINGS,
        staging_root: str | None = None,
        quarantine: bool = False,
    ):
        self.sources = sources
        self.settings = settings
        self.staging_root = staging_root
        self.quarantine = quarantine and staging_root is not None
        self.quarantine_path: str | None = None
        self._updates: dict[tuple[bool, bool], DataFrame] = {}
        self._staged = RunFolders(sources.spark, staging_root) if staging_root else None

    @property
    def spark(self):
        return self.sources.spark

    # stock history -------------------------------------------------------------
    @cached_property
    def _validated(self) -> tuple[DataFrame, DataFrame]:
        valid, rejected = I.validate_inventory_levels(self.sources.inventory_levels)
        if not self.quarantine:
            return valid, rejected
        # Only rejected rows are written; valid rows stay a filtered scan of the source,
        # which at scale costs a second read instead of a full rewrite of the log.
        path = f"{self.staging_root.rstrip('/')}/quarantine/inventory_levels/{new_version()}"
        rejected.write.mode("errorifexists").parquet(path)
        self.quarantine_path = path
        return valid, self.spark.read.schema(rejected.schema).parquet(path)

    @property
    def valid_levels(self) -> DataFrame:
        return self._validated[0]

    @property
    def rejected_levels(self) -> DataFrame:
        return self._validated[1]

    def updates(
        self, drop_unmatched_locations: bool = False, product_text: bool = True, since: _dt.date | None = None
    ) -> DataFrame:
        """The corrected updates; with ``since`` only those of local days from then on."""
        s, levels = self.sources, self.valid_levels
        if since is not None:
            # An offset moves an update by less than a day.  The text begins with its date, so the
            # bound also skips parts of the stored change log.
            levels = levels.where(F.col("updated_at") >= F.lit((since - _dt.timedelta(days=1)).isoformat()))
        updates = I.corrected_inventory_updates(
            levels,
            s.product_variants,
            s.products,
            s.locations,
            s.wrong_inventory_records,
            s.inventory_backfill,
            self.settings,
            drop_unmatched_locations=drop_unmatched_locations,
        )
        if since is not None:
            updates = updates.where(F.to_date("inventory_update_local_timestamp") >= F.lit(since))
        return updates if product_text else updates.drop(*I.PRODUCT_TEXT)

    def staged_updates(self, drop_unmatched_locations: bool = False, product_text: bool = True) -> DataFrame:
        """The corrected updates, written once for steps that read them several times."""
        wanted = (drop_unmatched_locations, product_text)
        if wanted not in self._updates:
            self._updates[wanted] = self.stage(self.updates(*wanted), "inventory_updates")
        return self._updates[wanted]

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate once and read it back (cuts lineage, avoids recomputing)."""
        return df if self._staged is None else self._staged.write(df, name)

    def finish(self) -> None:
        """Remove what this run staged.  Call it once the run's results are published; results
        that were not stored elsewhere still read the staged tables."""
        self._updates.clear()
        if self._staged is not None:
            self._staged.remove()

    def intervals(self, drop_unmatched_locations: bool = False, product_text: bool = True) -> DataFrame:
        return I.inventory_validity_intervals(self.staged_updates(drop_unmatched_locations, product_text), self.settings)

    @cached_property
    def calendar(self) -> DataFrame:
        return I.report_calendar(self.sources.calendar_dates, self.settings)

    def daily_inventory(self, drop_unmatched_locations: bool = False) -> DataFrame:
        return I.daily_inventory(self.intervals(drop_unmatched_locations), self.calendar, self.settings)

    def daily_stock(self, drop_unmatched_locations: bool = False) -> DataFrame:
        """The daily inventory without product type and title, which no report shows: these
        texts are then neither staged, shuffled nor sorted."""
        return I.daily_inventory(self.intervals(drop_unmatched_locations, product_text=False), self.calendar, self.settings)

    def daily_named_stock(self) -> DataFrame:
        """The rows of :meth:`daily_stock` that have a location name and a variant.  They need the
        updates only once, so nothing is staged."""
        intervals = I.inventory_validity_intervals(self.updates(product_text=False), self.settings, named_only=True)
        return I.daily_inventory(intervals, self.calendar, self.settings)

    def daily_shop_stock(self, drop_unmatched_locations: bool = False) -> DataFrame:
        return I.shop_stock_from_intervals(self.intervals(drop_unmatched_locations, product_text=False), self.calendar)

    # catalog -------------------------------------------------------------------
    @cached_property
    def daily_catalog(self) -> DataFrame:
        return C.daily_catalog(self.sources.catalog_loads, self.settings)

    # sales ---------------------------------------------------------------------
    @cached_property
    def sales_lines(self) -> DataFrame:
        s = self.sources
        return S.sales_lines(s.shop_orders, s.order_line_items, s.refund_line_items, self.settings)

    @cached_property
    def daily_net_sales(self) -> DataFrame:
        return S.daily_net_sales(self.sales_lines)

    def net_sales_since(self, day: _dt.date) -> DataFrame:
        """Daily net sales of order days from ``day`` on; only orders made since are read."""
        s = self.sources
        rules = replace(self.settings, sales_start=day)
        return S.daily_net_sales(S.sales_lines(s.shop_orders, s.order_line_items, s.refund_line_items, rules))

    # reports -------------------------------------------------------------------
    def location_restock_report(self, daily: DataFrame | None = None) -> DataFrame:
        # The catalog names a market and variant in every row, so stock without them never matches.
        daily = self.daily_named_stock() if daily is None else daily
        return R.location_restock_report(daily, self.daily_catalog, self.settings)

    def warehouse_gated_restock_report(self, report: DataFrame | None = None) -> DataFrame:
        report = self.location_restock_report() if report is None else report
        return R.warehouse_gated_restock_report(report, self.settings)

    def stock_sales_catalog(
        self, drop_unmatched_locations: bool = False, shop_stock: DataFrame | None = None, net_sales: DataFrame | None = None
    ) -> DataFrame:
        shop_stock = self.daily_shop_stock(drop_unmatched_locations) if shop_stock is None else shop_stock
        net_sales = self.daily_net_sales if net_sales is None else net_sales
        return R.stock_sales_catalog(shop_stock, net_sales, self.daily_catalog, self.settings)

    def market_scorecard(
        self,
        drop_unmatched_locations: bool | None = None,
        dedupe_keys: bool | None = None,
        shop_stock: DataFrame | None = None,
        net_sales: DataFrame | None = None,
    ) -> DataFrame:
        drop = self.settings.drop_unmatched_locations if drop_unmatched_locations is None else drop_unmatched_locations
        dedupe = self.settings.dedupe_scorecard_keys if dedupe_keys is None else dedupe_keys
        rows = self.stock_sales_catalog(drop, shop_stock, net_sales)
        if dedupe:
            return R.market_scorecard(R.one_row_per_key(rows), self.settings, multiply_by_repeats=False)
        return R.market_scorecard(rows, self.settings)
