"""Structured Streaming jobs over landed export files.

Each job keeps its progress in a checkpoint folder and writes every
micro-batch idempotently, so a stop and restart at any point gives the same
final table.
"""

from redress.streaming.jobs import (read_daily_counts, read_stream_table, start_daily_counts,
                                    start_ingest, start_revision_upsert)

__all__ = ["read_daily_counts", "read_stream_table", "start_daily_counts", "start_ingest",
           "start_revision_upsert"]
