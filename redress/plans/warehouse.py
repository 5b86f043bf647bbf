"""One run's tables, built lazily and shared by the reports and checks."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.config import BuildConfig
from redress.operators import materialize
from redress.plans import dimensions as dims
from redress.plans.fact import fct_complaints
from redress.plans.staging import canonical_names, stage_complaints
from redress.sources import Sources, raw_from_export


_KIND_COLUMNS = {
    "name": ["company_name_raw", "company_name"],
    "company": ["company_key", "company_name", "name_variant_count"],
    "lookup": ["company_name_raw", "company_name", "company_key"],
    "product": ["product_key", "product", "sub_product", "product_group", "display_order"],
}
_ALL_COLUMNS = {
    "company_name_raw": "string", "company_name": "string", "company_key": "string",
    "name_variant_count": "bigint", "product_key": "string", "product": "string",
    "sub_product": "string", "product_group": "string", "display_order": "int",
}


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias("kind")]
    for name, typ in _ALL_COLUMNS.items():
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


class Warehouse:
    """The star schema of one run over a raw table and the three lookup tables.

    Staging and the fact stay lazy plans. The data-derived dimensions are
    computed in one pass over staging and stored together (``dimension_rows``),
    so they are small, cut from the raw lineage, measured once, and broadcast
    only within the size limit.
    """

    def __init__(self, spark: SparkSession, raw: DataFrame, product_groups: DataFrame,
                 state_population: DataFrame, name_overrides: DataFrame,
                 cfg: BuildConfig = BuildConfig()):
        self.spark = spark
        self.raw = raw
        self.product_groups = product_groups
        self.state_population = state_population
        self.name_overrides = name_overrides
        self.cfg = cfg

    @classmethod
    def from_sources(cls, sources: Sources, cfg: BuildConfig = BuildConfig()) -> "Warehouse":
        raw = raw_from_export(sources.export(), cfg.loaded_at)
        return cls(sources.spark, raw, sources.product_groups(), sources.state_population(),
                   sources.name_overrides(), cfg)

    def using(self, **tables) -> "Warehouse":
        """A copy that takes the given tables (for example stored ones) as already built.

        Tables this warehouse has already built are shared with the copy.
        """
        w = type(self)(self.spark, self.raw, self.product_groups, self.state_population,
                       self.name_overrides, self.cfg)
        built = {k: v for k, v in self.__dict__.items()
                 if k not in ("spark", "raw", "product_groups", "state_population",
                              "name_overrides", "cfg")}
        w.__dict__.update(built)
        w.__dict__.update(tables)
        return w

    @property
    def max_rows(self) -> int:
        return self.cfg.max_broadcast_rows

    @cached_property
    def staging(self) -> DataFrame:
        return stage_complaints(self.raw, self.cfg)

    @cached_property
    def dimension_rows(self) -> DataFrame:
        """Every data-derived dimension row, computed in one job and stored once.

        One pass over staging finds the distinct company spellings and product
        pairs (grouping sets) and stores them; the canonical names, company dimension, company
        lookup and product dimension derived from them are written together as
        one small table tagged by ``kind``, so later joins read compact rows
        instead of re-deriving them.
        """
        keys = materialize(
            self.staging
            .groupingSets([["company_name_raw"], ["product", "sub_product"]],
                          "company_name_raw", "product", "sub_product")
            .agg(F.grouping_id().alias("_set")))
        # grouping_id bits follow the grouping columns: spellings -> 3, pairs -> 4
        spellings = keys.where((F.col("_set") == 3) & F.col("company_name_raw").isNotNull()) \
            .select("company_name_raw")
        pairs = keys.where((F.col("_set") == 4) & F.col("product").isNotNull()) \
            .select("product", "sub_product")
        # the two lookup tables join the distinct keys under Spark's own size check
        names = canonical_names(spellings, self.name_overrides, None)
        companies = dims.dim_company(names)
        lookup = dims.company_lookup(names, companies)
        products = dims.dim_product(pairs, self.product_groups, None)
        bundle = (_tagged(names, "name").unionByName(_tagged(companies, "company"))
                  .unionByName(_tagged(lookup, "lookup")).unionByName(_tagged(products, "product")))
        return materialize(bundle)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Row counts of the stored dimension rows by kind (one job over a small table)."""
        got = {r["kind"]: r["count"] for r in self.dimension_rows.groupBy("kind").count().collect()}
        return {k: got.get(k, 0) for k in ("name", "company", "lookup", "product")}

    def _kind(self, kind: str) -> DataFrame:
        return self.dimension_rows.where(F.col("kind") == kind).select(*_KIND_COLUMNS[kind])

    @cached_property
    def company_spellings(self) -> DataFrame:
        return self.canonical_names.select("company_name_raw").distinct()

    @cached_property
    def canonical_names(self) -> DataFrame:
        return self._kind("name")

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._kind("company")

    @cached_property
    def company_lookup(self) -> DataFrame:
        return self._kind("lookup")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._kind("product")

    @cached_property
    def dim_state(self) -> DataFrame:
        return dims.dim_state(self.state_population)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, self.cfg.start_date, self.cfg.as_of)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    @cached_property
    def stored_fact(self) -> DataFrame:
        """The fact computed once and read back, for runs that use it several times."""
        return materialize(self.fact)

    def fact_since(self, day) -> DataFrame:
        """Fact rows received on or after ``day``, with the window pushed to the scan.

        The dimensions still come from all of staging, so keys are the same as
        in the full fact.
        """
        return fct_complaints(stage_complaints(self.raw, self.cfg, since=day),
                              self.company_lookup, self.dim_product, self.max_rows, (),
                              self.sizes["lookup"], self.sizes["product"])

    def fact_with(self, *extra: str) -> DataFrame:
        """The fact, optionally carrying further staging columns for reports."""
        return fct_complaints(self.staging, self.company_lookup, self.dim_product,
                              self.max_rows, tuple(extra), self.sizes["lookup"],
                              self.sizes["product"])


#: Stored tables of the star, by the name that a warehouse gives them.
STAR = {"staging": "staging", "canonical_names": "canonical_names", "company_lookup": "company_lookup",
        "dim_company": "dim_company", "dim_date": "dim_date", "dim_product": "dim_product",
        "dim_state": "dim_state", "fact": "fct_complaints"}


class StoredWarehouse(Warehouse):
    """A warehouse whose star is read from stored tables; nothing of it is built again."""

    #: Row counts of the stored lookups aren't known beforehand; joins measure them.
    sizes = {"lookup": None, "product": None}

    def fact_since(self, day) -> DataFrame:
        """Stored fact rows received on or after ``day``; the filter reaches the scan."""
        return self.fact.where(F.col("received_date") >= F.lit(day))

    @classmethod
    def of(cls, w: Warehouse, tables: dict[str, DataFrame]) -> "StoredWarehouse":
        """The inputs of ``w`` with the star in ``tables``, by the names in ``STAR``."""
        stored = cls(w.spark, w.raw, w.product_groups, w.state_population, w.name_overrides, w.cfg)
        stored.__dict__.update({name: tables[table] for name, table in STAR.items()})
        return stored
