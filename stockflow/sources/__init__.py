"""Readers of the raw source tables and writers of the report tables."""

from stockflow.sources.schemas import SCHEMAS, SOURCE_TABLES
from stockflow.sources.tables import Sources, read_source
from stockflow.sources.sinks import publish, published_versions, read_published, workspace

__all__ = [
    "SCHEMAS",
    "SOURCE_TABLES",
    "Sources",
    "read_source",
    "publish",
    "read_published",
    "published_versions",
    "workspace",
]
