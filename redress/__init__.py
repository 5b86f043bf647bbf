"""redress: a Spark-native warehouse for consumer-complaint records.

It turns a raw complaint export into a tested star schema (calendar, company,
product and jurisdiction dimensions plus a complaint fact), builds the
reporting aggregates on top of it, runs data-quality checks, and keeps the
records current from revision exports in batch or as a stream.

Packages
--------
functions   Column expressions (cleaning, dates, keys, measures).
operators   Generic DataFrame operators (joins, densify, aggregates, checks,
            sketches, graph components, change history).
sources     Readers and writers (project tables, CSV, raw loads, published
            builds).
plans       The complaint warehouse composed from the operators.
streaming   Structured Streaming jobs for continuous ingest and upserts.
"""

from redress.config import BuildConfig, session

__all__ = ["BuildConfig", "session"]
