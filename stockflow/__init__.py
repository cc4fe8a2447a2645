"""stockflow: inventory, restock and sales reports for convenience retail, on Spark.

The library turns replicated shop-platform tables (a stock change log, product and
location lookups, catalog snapshots, orders, lines and refunds) into daily stock
per location, restock reports and a market scorecard, plus the diagnostics,
incremental refreshes and streaming views around them.
"""

from stockflow.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
