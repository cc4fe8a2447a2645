"""Business rules of the inventory and sales reports, gathered in one frozen object.

Every literal that the reports depend on lives here, so a job never hard-codes a
location name, a market code or a date.  Pass a modified copy
(``dataclasses.replace(DEFAULT_SETTINGS, ...)``) to change a rule for one run.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import Mapping


def _frozen(mapping: dict) -> Mapping:
    return MappingProxyType(dict(mapping))


# Test, training, office and other non-selling sites.  Their lookup row is dropped,
# so their stock rows keep a NULL location name.
EXCLUDED_LOCATIONS = (
    "MIA-101 Receiving Dock",
    "GVA-Training Room",
    "MIA-101-KW09",
    "NYC -Training Room",
    "NYC-Trial",
    "LAX - Trial",
    "88 Harbor Point Dr",
    "Team Pantry",
    "trial 1",
    "trial 2",
)

# The market warehouses: a location report row is kept by the warehouse-gated report
# only when one of these holds positive stock of the variant that day.
WAREHOUSES = (
    "MIA-101 Sellable Stock",
    "NYC-Central Warehouse",
    "LAX-Central Warehouse",
    "DAL - Central Warehouse",
    "SFO - Central Warehouse",
    "POR-Central Warehouse",
    "NSH-Central Warehouse",
    "AUS-Central Warehouse",
    "ATL-Central Warehouse",
    "HOU-044-GW02",
    "MIN-031-GW02",
    "BAL-019-GW03",
    "DET-023-GW02",
    "PHI-052-GW01",
    "SAT-026-GW01",
)

# Location names whose market is not their first three characters.
LOCATION_MARKET_OVERRIDES = {"Westside Pharmacy & Snacks": "LAX"}

# Catalog market text to market code; any other text passes through unchanged.
CITY_TO_MARKET = {
    "Miami": "MIA",
    "New York": "NYC",
    "Los Angeles": "LAX",
    "San Francisco": "SFO",
    "Dallas": "DAL",
    "Portland": "POR",
}

# Catalog markets that stand for several markets; each row becomes one row per code.
MARKET_SPLITS = {"BAL/WAS": ("BAL", "WAS")}

# Shop (schema_src) to market code; any other shop has no market (NULL).
SHOP_TO_MARKET = {
    "shop_sf": "SFO",
    "shop_la": "LAX",
    "shop_ny": "NYC",
    "shop_pdx": "POR",
    "shop_mia": "MIA",
    "shop_nsh": "NSH",
    "shop_atx": "AUS",
    "shop_dl": "DAL",
    "shop_atl": "ATL",
    "shop_hou": "HOU",
    "shop_mnp": "MIN",
    "shop_bal": "BAL",
    "shop_chi": "CHI",
    "shop_dc": "WAS",
    "shop_det": "DEL",
    "shop_phl": "PHI",
    "shop_sea": "SEA",
    "shop_san": "SAN",
}

# Sales-desk customers (first name, a space, last name) and the location their
# orders are credited to.
SALES_DESK_LOCATIONS = {
    "Rep Desk 14": "NYC-Central Warehouse",
    "Rep Sales 14": "NYC-Central Warehouse",
    "Rep Sales 17": "LAX-Central Warehouse",
    "Rep Sales 01": "MIA-101 Sellable Stock",
}

def default_as_of() -> str:
    """Run time of a job that is given none: the variable ``STOCKFLOW_AS_OF``, for repeated runs
    over a closed history, else the current time (UTC)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return os.environ.get("STOCKFLOW_AS_OF") or now.strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class Settings:
    """Rules of one report run.  ``as_of`` is the UTC run time as ``yyyy-MM-dd HH:mm:ss``."""

    as_of: str = field(default_factory=default_as_of)
    excluded_locations: tuple = EXCLUDED_LOCATIONS
    warehouses: tuple = WAREHOUSES
    location_market_overrides: Mapping = field(default_factory=lambda: _frozen(LOCATION_MARKET_OVERRIDES))
    city_to_market: Mapping = field(default_factory=lambda: _frozen(CITY_TO_MARKET))
    market_splits: Mapping = field(default_factory=lambda: _frozen(MARKET_SPLITS))
    shop_to_market: Mapping = field(default_factory=lambda: _frozen(SHOP_TO_MARKET))
    sales_desk_locations: Mapping = field(default_factory=lambda: _frozen(SALES_DESK_LOCATIONS))
    calendar_start: _dt.date = _dt.date(2020, 9, 7)
    calendar_shift_days: int = 2
    report_timezone: str = "US/Eastern"
    null_category: str = "0"
    placeholder_variant: int = 1
    order_offset_hours: int = -4
    sales_start: _dt.date = _dt.date(2020, 9, 9)
    trailing_days: int = 7
    stale_days: int = 14
    low_stock_threshold: int = 0
    # Optional scorecard behaviours; both off reproduce the original report.
    drop_unmatched_locations: bool = False
    dedupe_scorecard_keys: bool = False

    @property
    def first_valid_date(self) -> _dt.date:
        """First date with a full trailing window of sales history."""
        return self.sales_start + _dt.timedelta(days=self.trailing_days)

    def with_as_of(self, as_of: str | _dt.datetime | None) -> "Settings":
        """The same rules at another run time; None stands for the default one."""
        if as_of is None:
            as_of = default_as_of()
        if isinstance(as_of, _dt.datetime):
            as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
        return replace(self, as_of=as_of)


DEFAULT_SETTINGS = Settings()
