"""Readers and writers: project tables, CSV exports, raw loads and published builds."""

from redress.sources.tables import (EXPORT_COLUMNS, REVISION_COLUMNS, LOOKUP_SCHEMAS,
                                    Sources, read_lookup)
from redress.sources.raw import ingest_export, raw_from_export
from redress.sources.publish import Publisher, read_published

__all__ = [
    "EXPORT_COLUMNS", "REVISION_COLUMNS", "LOOKUP_SCHEMAS", "Sources", "read_lookup",
     "ingest_export", "raw_from_export",
    "Publisher", "read_published",
]
