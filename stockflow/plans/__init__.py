"""Composed stages of the inventory, catalog, sales and report pipelines."""
