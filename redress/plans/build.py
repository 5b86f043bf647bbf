"""The warehouse build as one job, published builds for reports to read, and comparing builds."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.config import BuildConfig
from redress.plans import quality, reporting
from redress.plans.staging import response_flags
from redress.plans.warehouse import STAR, StoredWarehouse, Warehouse
from redress.sources.publish import Publisher, latest_build, read_build

log = logging.getLogger(__name__)

AGGREGATES = ["agg_company_scorecard", "agg_complaint_trends_monthly", "agg_state_summary"]
BUILD_TABLES = ["staging", "dim_company", "dim_date", "dim_product", "dim_state",
                "fct_complaints", *AGGREGATES]
CHECKS = "_checks"


class BuildFailed(RuntimeError):
    """Raised when declared checks fail and the build is not published."""


def _write_all(pub: Publisher, frames: dict[str, DataFrame], threads: int) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return them read back."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(frames)))) as pool:
        futures = {name: pool.submit(pub.write, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_star(pub: Publisher, w: Warehouse, threads: int = 4) -> StoredWarehouse:
    """Write staging, the dimensions with their lookups and the fact into ``pub``'s folder.

    Each layer is read back before the next one uses it, so nothing is
    computed twice and later stages read compact Parquet; tables of one layer
    do not depend on each other and are written as concurrent jobs.
    """
    staging = pub.write("staging", w.staging)
    lazy = w.using(staging=staging)
    dims = _write_all(pub, {name: getattr(lazy, name) for name in STAR if name not in ("staging", "fact")}, threads)
    fact = pub.write("fct_complaints", lazy.using(**dims).fact)
    return StoredWarehouse.of(w, {"staging": staging, "fct_complaints": fact, **dims})


def build_aggregates(pub: Publisher, star: Warehouse, threads: int = 4) -> None:
    """Write the three reporting tables, built on the stored star, into ``pub``'s folder."""
    cfg, m = star.cfg, star.max_rows
    _write_all(pub, {
        "agg_company_scorecard": reporting.company_scorecard(
            star.fact, star.dim_company, cfg.as_of, cfg.scorecard_days, m),
        "agg_complaint_trends_monthly": reporting.monthly_trends(
            star.fact, star.dim_product, cfg.start_date, cfg.as_of, m),
        "agg_state_summary": reporting.state_summary(star.fact, star.dim_product, star.dim_state, m),
    }, threads)


def checked_tables(star: Warehouse, read) -> dict[str, DataFrame]:
    """Every table the declared checks look at, by name; ``read`` gives a stored table of the build."""
    return {
        "raw": star.raw, "staging": star.staging, "response_flags": response_flags(star.staging),
        "canonical_names": star.canonical_names, "date_spine": star.dim_date.select("date_day"),
        "dim_company": star.dim_company, "dim_date": star.dim_date, "dim_product": star.dim_product,
        "dim_state": star.dim_state, "fct_complaints": star.fact, **{name: read(name) for name in AGGREGATES},
        "product_groups": star.product_groups, "state_population": star.state_population,
        "name_overrides": star.name_overrides,
    }


def warehouse_build(spark: SparkSession, raw: DataFrame, product_groups: DataFrame,
                    state_population: DataFrame, name_overrides: DataFrame, root: str,
                    cfg: BuildConfig = BuildConfig(), fail_on_checks: bool = False,
                    source: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Build staging, the four dimensions, the fact and three aggregates.

    Every table goes into a new build folder; the declared checks run over the
    written tables and are stored with them, under the build's id and clock.
    The build is published only once complete (and, with ``fail_on_checks``,
    clean), so a stopped run leaves the previous build readable and a rerun
    writes a fresh, complete copy. Earlier builds and their check results stay.

    Returns (row counts per table, check results, build id).
    """
    pub = Publisher(spark, root, source)
    star = build_star(pub, Warehouse(spark, raw, product_groups, state_population, name_overrides, cfg))
    build_aggregates(pub, star)
    results = quality.check_suite(checked_tables(star, lambda name: spark.read.parquet(pub.path(name))))
    checks = pub.write(CHECKS, quality.with_subjects(results, quality.declared_checks()).select(
        F.lit(pub.build_id).alias("build_id"), F.lit(cfg.as_of).alias("as_of"), "table_name", "check", "check_type",
        "column_name", "failures", "status"))
    failed = [(r["table_name"], r["check"], r["failures"])
              for r in checks.where(F.col("status") == "fail").collect()]
    for table, check, failures in failed:
        log.warning("check %s on %s failed with %d violations", check, table, failures)
    if fail_on_checks and failed:
        raise BuildFailed(f"{len(failed)} declared checks failed; build {pub.build_id} "
                          "not published")
    counts = [(name, spark.read.parquet(pub.path(name)).count()) for name in BUILD_TABLES]
    report = spark.createDataFrame(counts, "table_name string, row_count bigint")
    pub.publish()
    return report, checks, pub.build_id


def published_star(root: str, w: Warehouse, source: str) -> StoredWarehouse:
    """The stored star built from ``source``, the newest if there are several; built and published first if there is none."""
    build_id = latest_build(w.spark, root, *STAR.values(), source=source)
    if build_id is None:
        pub = Publisher(w.spark, root, source)
        star = build_star(pub, w)
        pub.publish()
        return star
    return StoredWarehouse.of(w, {name: read_build(w.spark, root, build_id, name) for name in STAR.values()})


def published_build(root: str, w: Warehouse, source: str) -> str:
    """Id of the newest complete, checked build made from ``source``; built and published first if there is none."""
    return latest_build(w.spark, root, *BUILD_TABLES, CHECKS, source=source) or warehouse_build(
        w.spark, w.raw, w.product_groups, w.state_population, w.name_overrides, root, w.cfg, source=source)[2]


def scorecard_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each company's scorecard differs between two builds.

    One row per company of either scorecard, changed or not. An absent company
    counts 0 complaints; a difference from a value that is missing is NULL.
    """
    b, a = before.alias("b"), after.alias("a")
    count = {side: F.coalesce(F.col(f"{side}.complaint_count"), F.lit(0)) for side in "ba"}
    change = lambda measure: F.col(f"a.{measure}") - F.col(f"b.{measure}")
    return b.join(a, "company_name", "full").select(
        "company_name", count["b"].alias("count_before"), count["a"].alias("count_after"),
        (count["a"] - count["b"]).alias("count_change"),
        change("timely_response_rate").alias("timely_response_rate_change"),
        change("relief_rate").alias("relief_rate_change"),
        change("median_days_to_company").alias("median_days_change"))


def checks_of_builds(spark: SparkSession, root: str, build_ids: list[str]) -> DataFrame:
    """Stored results of the declared checks of several builds: one row per build and check."""
    return spark.read.parquet(*[f"{root.rstrip('/')}/builds/{b}/{CHECKS}" for b in build_ids]).select(
        "build_id", "as_of", "table_name", "check_type", "column_name", "failures", "status")
