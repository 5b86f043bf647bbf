"""Reporting tables built on the star.

Each report aggregates the fact first (partial aggregation absorbs hot
companies and products) and only then joins the small result to dimensions or
to a zero-filled grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redress.functions import month_start, per_capita, share_of, year_month
from redress.operators import densify, explode_range, pivot_counts, sized_broadcast, top_k
from redress.plans.staging import RESPONSE_BUCKETS


def _outcome_aggs() -> list:
    return [F.count(F.lit(1)).alias("complaint_count"),
            share_of("is_timely").alias("timely_response_rate"),
            share_of("got_relief").alias("relief_rate")]


def company_scorecard(fact: DataFrame, companies: DataFrame, as_of: dt.date,
                      days: int = 365, max_rows: int = 2_000_000) -> DataFrame:
    """Per company over the trailing ``days`` before ``as_of`` (inclusive, no upper bound).

    Count, timely and relief shares (NULL flags count as false) and the exact
    median forwarding delay. Companies without complaints in the window are
    absent. Complaints are counted by company and delay first, so the median
    is taken over a few hundred counted delays a company, not over its rows.
    """
    since = as_of - dt.timedelta(days=days)
    by_delay = (fact.where((F.col("received_date") >= F.lit(since)) & F.col("company_key").isNotNull())
                .groupBy("company_key", "days_to_company")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_timely").alias("_timely"),
                     F.count_if("got_relief").alias("_relief")))
    scored = by_delay.groupBy("company_key").agg(
        F.sum("_n").alias("complaint_count"),
        (F.sum("_timely") / F.sum("_n")).alias("timely_response_rate"),
        (F.sum("_relief") / F.sum("_n")).alias("relief_rate"),
        F.percentile("days_to_company", F.lit(0.5), F.col("_n")).alias("median_days_to_company"))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return scored.join(names, "company_key").select(
        "company_key", "company_name", "complaint_count", "timely_response_rate",
        "relief_rate", "median_days_to_company")


def adjusted_scorecard(fact: DataFrame, companies: DataFrame, as_of: dt.date, days: int = 365,
                       max_rows: int = 2_000_000) -> DataFrame:
    """Each company's timely answers and reliefs against what is usual for the same complaints.

    ``fact`` carries the staged ``product``, ``sub_product`` and ``issue``; rows
    alike in all three (NULL being a value) form a cell. A company's expected
    count adds up, over its rows, the share that all companies reach in the
    row's cell. The ratio of actual to expected is NULL where nothing is
    expected. Rows are counted by company and cell first, so a cell's window
    holds one row a company.
    """
    since = as_of - dt.timedelta(days=days)
    cell = ["product", "sub_product", "issue"]
    counted = (fact.where((F.col("received_date") >= F.lit(since)) & F.col("company_key").isNotNull())
               .groupBy("company_key", *cell)
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_timely").alias("timely"),
                    F.count_if("got_relief").alias("relief")))
    all_companies = Window.partitionBy(*cell)
    share = lambda flag: F.sum(flag).over(all_companies) / F.sum("n").over(all_companies)
    scored = (counted.withColumn("_timely", F.col("n") * share("timely"))
              .withColumn("_relief", F.col("n") * share("relief"))
              .groupBy("company_key").agg(
                  F.sum("n").alias("complaint_count"),
                  F.sum("timely").alias("timely_count"), F.sum("_timely").alias("expected_timely_count"),
                  F.sum("relief").alias("relief_count"), F.sum("_relief").alias("expected_relief_count")))
    ratio = lambda flag: F.try_divide(F.col(f"{flag}_count").cast("double"), F.col(f"expected_{flag}_count"))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return scored.join(names, "company_key").select(
        "company_name", "complaint_count", "timely_count", "expected_timely_count", ratio("timely").alias("timely_ratio"),
        "relief_count", "expected_relief_count", ratio("relief").alias("relief_ratio"))


def top_companies(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` companies with the most complaints; ties by name in binary order."""
    ranked = top_k(scorecard, [F.desc("complaint_count"), F.asc("company_name")], k)
    return ranked.select("rank", "company_key", "company_name", "complaint_count",
                         "timely_response_rate", "relief_rate", "median_days_to_company")


def product_groups_of(products: DataFrame) -> DataFrame:
    """Distinct (product_group, display_order) of the product dimension, NULL group included."""
    return products.select("product_group", "display_order").distinct()


def _fact_groups(fact: DataFrame, products: DataFrame, max_rows: int, how: str = "inner") -> DataFrame:
    dim = sized_broadcast(products.select("product_key", "product_group", "display_order"),
                          max_rows)
    return fact.join(dim, "product_key", how)


def monthly_trends(fact: DataFrame, products: DataFrame, first_day: dt.date, last_day: dt.date,
                   max_rows: int = 2_000_000) -> DataFrame:
    """Every calendar month x every product group: count and two rates.

    Empty cells count 0 with NULL rates. Rows with no product key, months past
    the calendar, and the NULL group (plain equality) never match the grid.
    """
    counted = (_fact_groups(fact, products, max_rows)
               .groupBy(month_start("received_date").alias("month_start_date"), "product_group")
               .agg(*_outcome_aggs()))
    grid = explode_range(product_groups_of(products), "month_start_date",
                         first_day.replace(day=1), last_day.replace(day=1), "1 month")
    grid = grid.select("month_start_date", year_month("month_start_date").alias("year_month"),
                       "product_group", "display_order")
    out = densify(grid, counted, ["month_start_date", "product_group"], ["complaint_count"])
    return out.select("month_start_date", "year_month", "product_group", "display_order",
                      "complaint_count", "timely_response_rate", "relief_rate")


def state_summary(fact: DataFrame, products: DataFrame, states: DataFrame,
                  max_rows: int = 2_000_000) -> DataFrame:
    """Every jurisdiction x every product group over all dates.

    Count, per-100,000 rate (NULL when the population is unknown or 0) and a
    count per response bucket. NULL and unlisted states drop out.
    """
    counted = (_fact_groups(fact.where(F.col("state_code").isNotNull()), products, max_rows)
               .groupBy("state_code", "product_group")
               .agg(F.count(F.lit(1)).alias("complaint_count"),
                    *pivot_counts("response_bucket", RESPONSE_BUCKETS)))
    groups = product_groups_of(products)
    listed = groups.agg(F.collect_list(F.struct("product_group", "display_order")).alias("g"))
    grid = (states.select("state_code", "state_name", "census_region", "jurisdiction_type",
                          "population")
            .withColumn("g", F.explode(listed.scalar()))
            .select("*", "g.product_group", "g.display_order").drop("g"))
    bucket_cols = [f"{b}_count" for b in RESPONSE_BUCKETS]
    out = densify(grid, counted, ["state_code", "product_group"],
                  ["complaint_count"] + bucket_cols)
    return out.select(
        "state_code", "state_name", "census_region", "jurisdiction_type", "population",
        "product_group", "display_order", "complaint_count",
        per_capita("complaint_count", "population").alias("complaints_per_100k"),
        *bucket_cols)


def census_region_summary(summary: DataFrame) -> DataFrame:
    """Roll the state summary up to census regions (NULL region its own row)."""
    populated = F.col("population").isNotNull() & (F.col("population") != 0)
    rolled = summary.groupBy("census_region", "product_group", "display_order").agg(
        F.sum("complaint_count").cast("long").alias("complaint_count"),
        F.sum(F.when(populated, F.col("population"))).cast("long").alias("population"),
        F.sum(F.when(populated, F.col("complaint_count"))).alias("_populated_count"))
    return rolled.select(
        "census_region", "product_group", "display_order", "complaint_count", "population",
        per_capita("_populated_count", "population").alias("complaints_per_100k"))


def state_month_counts(fact: DataFrame, states: DataFrame, first_day: dt.date,
                       last_day: dt.date) -> DataFrame:
    """Every listed jurisdiction x every calendar month: complaints and relief outcomes."""
    counted = (fact.where(F.col("state_code").isNotNull())
               .groupBy("state_code", month_start("received_date").alias("month_start_date"))
               .agg(F.count(F.lit(1)).alias("complaint_count"),
                    F.count_if(F.col("got_relief")).alias("relief_count")))
    grid = explode_range(states.select("state_code"), "month_start_date",
                         first_day.replace(day=1), last_day.replace(day=1), "1 month")
    return densify(grid, counted, ["state_code", "month_start_date"],
                   ["complaint_count", "relief_count"])


def response_bucket_monthly(fact: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every calendar month x the six buckets: count and share of the month."""
    counted = (fact.groupBy(month_start("received_date").alias("month_start_date"),
                            "response_bucket")
               .agg(F.count(F.lit(1)).alias("complaint_count")))
    buckets = fact.sparkSession.createDataFrame([(b,) for b in RESPONSE_BUCKETS],
                                                "response_bucket string")
    grid = explode_range(buckets, "month_start_date", first_day.replace(day=1),
                         last_day.replace(day=1), "1 month")
    grid = grid.select("month_start_date", "response_bucket")
    out = densify(grid, counted, ["month_start_date", "response_bucket"], ["complaint_count"])
    month_total = F.sum("complaint_count").over(Window.partitionBy("month_start_date"))
    return out.select("month_start_date", "response_bucket", "complaint_count",
                      F.when(month_total > 0, F.col("complaint_count") / month_total)
                      .alias("share_of_month"))


def company_monthly_counts(fact: DataFrame, companies: DataFrame,
                           max_rows: int = 2_000_000) -> DataFrame:
    """Per company and month with complaints: count and two rates (no zero-filling)."""
    counted = (fact.where(F.col("company_key").isNotNull())
               .groupBy("company_key", month_start("received_date").alias("month_start_date"))
               .agg(*_outcome_aggs()))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return counted.join(names, "company_key").select(
        "company_name", "month_start_date", "complaint_count", "timely_response_rate",
        "relief_rate")


def product_pair_summary(fact: DataFrame, products: DataFrame,
                         max_rows: int = 2_000_000) -> DataFrame:
    """Per product pair with complaints: volume, two rates and the median delay."""
    counted = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
               .agg(*_outcome_aggs(), F.median("days_to_company").alias("median_days_to_company")))
    dim = sized_broadcast(products.select("product_key", "product", "sub_product",
                                          "product_group"), max_rows)
    return counted.join(dim, "product_key").select(
        "product", "sub_product", "product_group", "complaint_count", "timely_response_rate",
        "relief_rate", "median_days_to_company")


def days_to_company_by_group(fact: DataFrame, products: DataFrame,
                             max_rows: int = 2_000_000) -> DataFrame:
    """Forwarding delay per product group: counts, backwards dates, exact percentiles.

    Unmapped products and rows without a product key form one NULL group.
    """
    days = F.col("days_to_company")
    return (_fact_groups(fact, products, max_rows, "left").groupBy("product_group").agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.count(days).alias("forwarded_count"),
        F.count_if(days < 0).alias("negative_count"),
        F.percentile(days, F.lit(0.5)).alias("median_days"),
        F.percentile(days, F.lit(0.9)).alias("p90_days")))


def channel_response_lag(fact: DataFrame) -> DataFrame:
    """Per submission channel: volume, median forwarding delay, untimely share."""
    untimely = F.when(F.col("is_timely") == F.lit(False), F.lit(1.0)).otherwise(F.lit(0.0))
    return fact.groupBy("submission_channel").agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.median("days_to_company").alias("median_days_to_company"),
        F.avg(untimely).alias("untimely_rate"))


def channel_monthly_mix(staged: DataFrame) -> DataFrame:
    """Per month and channel: count and share of the month's staged rows."""
    counted = (staged.groupBy(month_start("received_date").alias("month_start_date"),
                              "submission_channel")
               .agg(F.count(F.lit(1)).alias("complaint_count")))
    total = F.sum("complaint_count").over(Window.partitionBy("month_start_date"))
    return counted.select("month_start_date", "submission_channel", "complaint_count",
                          (F.col("complaint_count") / total).alias("share_of_month"))


def issue_top_by_product(staged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent issues of each product; ties by issue in binary order."""
    counted = (staged.where(F.col("product").isNotNull() & F.col("issue").isNotNull())
               .groupBy("product", "issue").agg(F.count(F.lit(1)).alias("complaint_count")))
    total = F.sum("complaint_count").over(Window.partitionBy("product"))
    shared = counted.withColumn("share_of_product", F.col("complaint_count") / total)
    from redress.operators import top_k_per_group
    ranked = top_k_per_group(shared, ["product"],
                             [F.desc("complaint_count"), F.asc("issue")], k)
    return ranked.select("product", "rank", "issue", "complaint_count", "share_of_product")


def group_company_leaders(fact: DataFrame, companies: DataFrame, products: DataFrame,
                          as_of: dt.date, days: int = 365, k: int = 5,
                          max_rows: int = 2_000_000) -> DataFrame:
    """Per product group, the ``k`` companies with most complaints in the trailing year."""
    from redress.operators import top_k_per_group
    since = as_of - dt.timedelta(days=days)
    rows = _fact_groups(fact.where((F.col("received_date") >= F.lit(since))
                                   & F.col("company_key").isNotNull()), products, max_rows)
    counted = (rows.where(F.col("product_group").isNotNull())
               .groupBy("product_group", "company_key")
               .agg(F.count(F.lit(1)).alias("complaint_count")))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    named = counted.join(names, "company_key")
    total = F.sum("complaint_count").over(Window.partitionBy("product_group"))
    shared = named.withColumn("share_of_group", F.col("complaint_count") / total)
    ranked = top_k_per_group(shared, ["product_group"],
                             [F.desc("complaint_count"), F.asc("company_name")], k)
    return ranked.select("product_group", "rank", "company_name", "complaint_count",
                         "share_of_group")


def yoy_monthly_growth(trends: DataFrame) -> DataFrame:
    """Each trends row against the same group twelve months earlier."""
    cur, prior = trends.alias("c"), trends.alias("p")
    cond = ((F.col("p.month_start_date") == F.add_months(F.col("c.month_start_date"), -12))
            & F.col("c.product_group").eqNullSafe(F.col("p.product_group"))
            & F.col("c.display_order").eqNullSafe(F.col("p.display_order")))
    joined = cur.join(prior, cond, "left")
    prior_count = F.col("p.complaint_count")
    return joined.select(
        F.col("c.month_start_date").alias("month_start_date"),
        F.col("c.product_group").alias("product_group"),
        F.col("c.display_order").alias("display_order"),
        F.col("c.complaint_count").alias("complaint_count"),
        prior_count.alias("prior_year_count"),
        F.when(prior_count.isNull() | (prior_count == 0), F.lit(None).cast("double"))
        .otherwise(F.col("c.complaint_count") / prior_count - F.lit(1.0)).alias("growth"))


def rolling_28d_counts(fact: DataFrame, products: DataFrame, first_day: dt.date,
                       last_day: dt.date, window_days: int = 28,
                       max_rows: int = 2_000_000) -> DataFrame:
    """Every calendar day x every non-NULL product group: daily and trailing-window counts.

    Daily counts are aggregated first; the trailing sum is a range window over
    day numbers per group, taken over the grid days and all observed days so
    rows just before the calendar still count.
    """
    daily = (_fact_groups(fact, products, max_rows)
             .where(F.col("product_group").isNotNull())
             .groupBy("received_date", "product_group")
             .agg(F.count(F.lit(1)).alias("daily_count"))
             .withColumnRenamed("received_date", "date_day"))
    groups = product_groups_of(products).where(F.col("product_group").isNotNull()) \
        .select("product_group").distinct()
    grid = explode_range(groups, "date_day", first_day, last_day).withColumn("_grid", F.lit(True))
    both = grid.join(daily, ["date_day", "product_group"], "full")
    day_no = F.unix_date("date_day").cast("long")
    w = (Window.partitionBy("product_group").orderBy(day_no)
         .rangeBetween(-(window_days - 1), 0))
    rolled = both.select(
        "date_day", "product_group", "_grid",
        F.coalesce("daily_count", F.lit(0)).cast("long").alias("daily_count"),
        F.coalesce(F.sum("daily_count").over(w), F.lit(0)).cast("long").alias("rolling_28d_count"))
    return rolled.where(F.col("_grid")).drop("_grid")


def zip3_summary(staged: DataFrame) -> DataFrame:
    """Per state and three-digit ZIP prefix, counting truncated ZIP codes too."""
    zip_code = F.col("zip_code")
    prefix = F.substring(zip_code, 1, 3)
    rows = staged.where(zip_code.isNotNull() & prefix.rlike("^[0-9]{3}$"))
    return rows.groupBy("state_code", prefix.alias("zip3")).agg(
        F.count(F.lit(1)).alias("complaint_count"),
        F.count_if(~zip_code.rlike(r"^[0-9]{5}\z")).alias("truncated_count"))


def tag_summary(fact_with_tags: DataFrame, products: DataFrame,
                max_rows: int = 2_000_000) -> DataFrame:
    """Outcomes per consumer tag and product group; untagged rows count as ``none``."""
    from redress.functions import strip_spaces
    items = F.transform(F.split(F.col("tags"), ","), lambda t: strip_spaces(t))
    tags = F.array_distinct(F.filter(items, lambda t: t != F.lit("")))
    tagged = fact_with_tags.withColumn(
        "tag", F.explode(F.when(F.col("tags").isNull(), F.array(F.lit("none"))).otherwise(tags)))
    return (_fact_groups(tagged, products, max_rows, "left")
            .groupBy("tag", "product_group").agg(*_outcome_aggs()))


def unmapped_products(staged: DataFrame, product_groups: DataFrame,
                      max_rows: int = 2_000_000) -> DataFrame:
    """Staged products missing from the product-group lookup."""
    lookup = sized_broadcast(product_groups.select("product"), max_rows)
    missing = staged.where(F.col("product").isNotNull()).join(lookup, "product", "left_anti")
    return missing.groupBy("product").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.min("received_date").alias("first_received"),
        F.max("received_date").alias("last_received"))


def narrative_coverage(export: DataFrame) -> DataFrame:
    """Per stored product value: rows, rows with a narrative, and narrative lengths."""
    narrative = F.col("consumer_complaint_narrative")
    has = narrative.isNotNull() & (narrative != "")
    length = F.when(has, F.length(narrative))
    return export.groupBy("product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has).alias("with_narrative"),
        F.avg(length).alias("mean_chars"),
        F.max(length).cast("long").alias("max_chars"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of each month from ``first``'s month through ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + (m == 12), m % 12 + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def scorecard_monthly_history(fact: DataFrame, companies: DataFrame, first_end: dt.date,
                              last_end: dt.date, days: int = 365,
                              max_rows: int = 2_000_000) -> DataFrame:
    """The trailing-year scorecard as of every month end from ``first_end`` to ``last_end``.

    Rows are first reduced to (company, day, delay) counts; each reduced row
    is sent to the (at most 13) month ends whose window covers its day and
    summed per (month end, company, delay). The exact median then comes from
    that delay histogram (cumulative counts in delay order), so no window or
    aggregate ever holds raw fact rows.
    """
    reduced = (fact.where(F.col("company_key").isNotNull())
               .groupBy("company_key", "received_date", "days_to_company")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("is_timely")).alias("timely"),
                    F.count_if(F.col("got_relief")).alias("relief")))
    d = F.col("received_date")
    ends = F.transform(F.sequence(F.trunc(d, "month"), F.trunc(F.date_add(d, days), "month"),
                                  F.expr("INTERVAL 1 month")), lambda m: F.last_day(m))
    lo, hi = F.lit(first_end), F.lit(last_end)
    windows = F.filter(ends, lambda e: (e >= d) & (F.date_sub(e, days) <= d)
                       & (e >= lo) & (e <= hi))
    histogram = (reduced.withColumn("as_of_date", F.explode(windows))
                 .groupBy("as_of_date", "company_key", "days_to_company")
                 .agg(F.sum("n").alias("n"), F.sum("timely").alias("timely"),
                      F.sum("relief").alias("relief")))
    delay = F.col("days_to_company")
    known = F.when(delay.isNotNull(), F.col("n")).otherwise(F.lit(0))
    group = Window.partitionBy("as_of_date", "company_key")
    ordered = group.orderBy(delay.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (histogram.withColumn("_cum", F.sum(known).over(ordered))
              .withColumn("_known", F.sum(known).over(group)))
    lo_rank = F.floor((F.col("_known") + 1) / 2)
    hi_rank = F.floor(F.col("_known") / 2) + 1

    def at(rank):
        # the least delay whose cumulative count reaches the rank
        return F.min(F.when(delay.isNotNull() & (F.col("_cum") >= rank), delay))

    scored = ranked.groupBy("as_of_date", "company_key").agg(
        F.sum("n").cast("long").alias("complaint_count"),
        (F.sum("timely") / F.sum("n")).alias("timely_response_rate"),
        (F.sum("relief") / F.sum("n")).alias("relief_rate"),
        ((at(lo_rank) + at(hi_rank)) / F.lit(2.0)).alias("median_days_to_company"))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return scored.join(names, "company_key").select(
        "as_of_date", "company_name", "complaint_count", "timely_response_rate", "relief_rate",
        "median_days_to_company")


def company_response_mix(fact: DataFrame, companies: DataFrame, as_of: dt.date,
                         days: int = 365, max_rows: int = 2_000_000) -> DataFrame:
    """Per company over the trailing ``days``: complaints by response bucket and untimely answers.

    The bucket counts add up to the complaint count; one aggregate, no pivot
    shuffle.
    """
    since = as_of - dt.timedelta(days=days)
    counted = (fact.where((F.col("received_date") >= F.lit(since))
                          & F.col("company_key").isNotNull())
               .groupBy("company_key")
               .agg(F.count(F.lit(1)).alias("complaint_count"),
                    *pivot_counts("response_bucket", RESPONSE_BUCKETS),
                    F.count_if(F.col("is_timely") == F.lit(False)).alias("untimely_count")))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return counted.join(names, "company_key").select(
        "company_name", "complaint_count", *[f"{b}_count" for b in RESPONSE_BUCKETS],
        "untimely_count")


def forwarding_anomalies(fact: DataFrame, companies: DataFrame,
                         max_rows: int = 2_000_000) -> DataFrame:
    """Per company, complaints not yet forwarded and complaints forwarded before receipt.

    These rows leave the delay medians undefined or pull them below zero; only
    companies with at least one such complaint are listed.
    """
    days = F.col("days_to_company")
    counted = (fact.where(F.col("company_key").isNotNull()).groupBy("company_key")
               .agg(F.count(F.lit(1)).alias("complaint_count"),
                    F.count_if(days.isNull()).alias("not_forwarded_count"),
                    F.count_if(days < 0).alias("sent_before_received_count"),
                    F.min(days).alias("min_days_to_company"))
               .where((F.col("not_forwarded_count") > 0)
                      | (F.col("sent_before_received_count") > 0)))
    names = sized_broadcast(companies.select("company_key", "company_name"), max_rows)
    return counted.join(names, "company_key").select(
        "company_name", "complaint_count", "not_forwarded_count",
        "sent_before_received_count", "min_days_to_company")
