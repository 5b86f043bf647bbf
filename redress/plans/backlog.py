"""The backlog of open complaints over time, from the versions that revisions brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions import clean_text, utc_date
from redress.operators import explode_range
from redress.plans.revisions import export_as_versions

VERSION_COLUMNS = ["complaint_id", "exported_at", "date_received", "product", "company_response_to_consumer"]


def open_changes(export: DataFrame, revisions: DataFrame, first_day: dt.date) -> DataFrame:
    """Days at whose end a complaint turns open or closed: one row per change.

    A complaint is open at a day's end if any of its latest versions by then is
    in progress; versions of the export count from before the first revision.
    Changes before ``first_day`` are put on the day before it, so each
    complaint has at most its state then and the changes since. ``product`` is
    the least one of all its versions and ``received`` the earliest date.
    """
    versions = export_as_versions(export).select(*VERSION_COLUMNS).unionByName(
        revisions.select(*VERSION_COLUMNS)).where(F.col("complaint_id").isNotNull())
    in_progress = F.coalesce(clean_text("company_response_to_consumer") == "In progress", F.lit(False))
    points = versions.groupBy("complaint_id", "exported_at").agg(
        F.max(in_progress).alias("open"), F.min(clean_text("product")).alias("product"),
        F.min(utc_date("date_received")).alias("received"))
    start = F.lit(first_day - dt.timedelta(days=1))
    day = F.greatest(F.coalesce(utc_date("exported_at"), start), start)
    latest = F.struct(F.col("exported_at").isNotNull(), "exported_at")  # the last version of the day
    ends = points.groupBy("complaint_id", day.alias("day")).agg(
        F.max_by("open", latest).alias("open"), F.min("product").alias("product"), F.min("received").alias("received"))
    own = Window.partitionBy("complaint_id")
    before = F.coalesce(F.lag("open").over(own.orderBy("day")), F.lit(False))
    return ends.select("complaint_id", "day", "open", (F.col("open") != before).alias("_turns"),
                       F.min("product").over(own).alias("product"), F.min("received").over(own).alias("received")
                       ).where("_turns").drop("_turns")


def backlog_burndown(changes: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Open complaints at the start and end of every day, and how many opened and closed in between, by product.

    ``changes`` are those of ``open_changes`` with the same first day. A product
    has a row for each day, or none if it never has an open complaint at a
    day's end from the day before the first to the last. Complaints without a
    product form a row of their own.
    """
    counted = changes.where(F.col("day") <= F.lit(last_day)).groupBy("product", "day").agg(
        F.count_if("open").alias("opened"), F.count_if(~F.col("open")).alias("closed"))
    zero = F.lit(0).cast("long")
    days = explode_range(counted.select("product").distinct(), "day", first_day, last_day).select(
        "product", "day", zero.alias("opened"), zero.alias("closed"))
    daily = counted.unionByName(days).groupBy("product", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    running = Window.partitionBy("product").orderBy("day")
    at_end = F.sum(F.col("opened") - F.col("closed")).over(running)
    # every change of a product starts with an opening, so products with changes have had an open complaint
    return daily.withColumn("open_at_end", at_end).withColumn(
        "open_at_start", F.col("open_at_end") - F.col("opened") + F.col("closed")).where(
        F.col("day") >= F.lit(first_day)).select("day", "product", "open_at_start", "opened", "closed", "open_at_end")


def time_to_close(changes: DataFrame, last_day: dt.date) -> DataFrame:
    """Share of complaints still open at each age, by product (the Kaplan-Meier estimate).

    A complaint is watched from the first day it is open to the day it first
    closes, or to ``last_day`` if it stays open. Those still open count as at
    risk as long as they were watched, so leaving them out doesn't bias the
    estimate. There is a row for each age at which a complaint closes.
    """
    first = changes.where(F.col("day") <= F.lit(last_day)).groupBy("complaint_id", "product", "received").agg(
        F.min(F.when(F.col("open"), F.col("day"))).alias("since"), F.min(F.when(~F.col("open"), F.col("day"))).alias("closed"))
    age = lambda day: F.datediff(day, "received").cast("long")
    watched = first.select("product", age(F.col("since")).alias("entry"), age(F.coalesce("closed", F.lit(last_day))).alias("exit"),
                           F.col("closed").isNotNull().alias("closes"))
    # at risk at an age: entered before it, not gone before it
    step = lambda age, change, closed: F.struct(
        age.alias("age_days"), F.lit(change).cast("long").alias("change"), closed.cast("long").alias("closed"))
    steps = watched.select("product", F.explode(F.array(
        step(F.col("entry") + 1, 1, F.lit(0)), step(F.col("exit") + 1, -1, F.lit(0)),
        step(F.col("exit"), 0, F.col("closes")))).alias("s")).select("product", "s.*")
    by_age = steps.groupBy("product", "age_days").agg(F.sum("change").alias("change"), F.sum("closed").alias("closed_count"))
    running = Window.partitionBy("product").orderBy("age_days")
    counted = by_age.withColumn("at_risk_count", F.sum("change").over(running)).where(F.col("closed_count") > 0)
    return counted.select("product", "age_days", "closed_count", "at_risk_count",
                          F.exp(-F.sum(F.col("closed_count") / F.col("at_risk_count")).over(running)).alias("still_open_share"))
