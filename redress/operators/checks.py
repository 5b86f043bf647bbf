"""Declarative data checks that return failure counts.

A check passes when it finds no violations. Row-level checks (not-null,
accepted values) of one table run together in a single aggregate; key and
relationship checks aggregate keys before comparing them, so a hot key or a
large parent never moves whole rows.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class Check:
    """One declared check on a named table.

    kinds:
      ``not_null``     rows where any of ``columns`` is NULL
      ``accepted``     rows whose non-NULL ``columns[0]`` is outside ``values``
      ``unique``       distinct non-NULL values of ``columns[0]`` (or of
                       ``expression``) found on more than one row
      ``unique_combination``  distinct combinations of ``columns`` (NULL a value)
                       found on more than one row
      ``relationship`` rows whose non-NULL ``columns[0]`` matches no
                       ``parent_column`` of table ``parent``
    """

    table: str
    name: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    expression: Callable[[], Column] | None = None
    enabled: bool = True


def not_null(table: str, *cols: str, name: str | None = None) -> Check:
    return Check(table, name or f"{cols[0]}_not_null", "not_null", tuple(cols))


def unique(table: str, col: str, name: str | None = None) -> Check:
    return Check(table, name or f"{col}_unique", "unique", (col,))


def key(table: str, col: str) -> list[Check]:
    """A key is unique and not NULL: two checks."""
    return [unique(table, col), not_null(table, col)]


def accepted(table: str, col: str, values, name: str | None = None) -> Check:
    return Check(table, name or f"{col}_accepted", "accepted", (col,), tuple(values))


def unique_combination(table: str, *cols: str, name: str | None = None) -> Check:
    return Check(table, name or ("_".join(cols) + "_unique"), "unique_combination", tuple(cols))


def relationship(table: str, col: str, parent: str, parent_col: str,
                 name: str | None = None) -> Check:
    return Check(table, name or f"{col}_in_{parent}", "relationship", (col,),
                 parent=parent, parent_column=parent_col)


def _row_level(check: Check) -> Column:
    if check.kind == "not_null":
        cond = None
        for c in check.columns:
            cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
        return F.count_if(cond)
    col = F.col(check.columns[0])
    return F.count_if(col.isNotNull() & ~col.isin(*check.values))


def _key_text(cols: list[Column]) -> Column:
    """An exact text form of one or more values (NULL is a value of its own)."""
    parts = [F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")))
        for c in cols]
    return F.concat_ws("|", *parts)


def _key_failures(table_name: str, table: DataFrame, checks: list[Check]) -> DataFrame:
    """All key checks of one table from one stacked aggregate over (check, key)."""
    entries = []
    for check in checks:
        if check.kind == "unique":
            k = check.expression() if check.expression else F.col(check.columns[0])
            key = F.when(k.isNotNull(), _key_text([k]))
        else:
            key = _key_text([F.col(c) for c in check.columns])
        entries.append(F.struct(F.lit(check.name).alias("check"), key.alias("key")))
    stacked = (table.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
               .where(F.col("key").isNotNull()))
    repeated = (stacked.groupBy("check", "key").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1))
    return _per_check(table_name, checks, repeated,
                      lambda c: F.count_if(F.col("check") == F.lit(c.name)))


def _orphan_failures(table_name: str, table: DataFrame, checks: list[Check],
                     tables: dict[str, DataFrame]) -> DataFrame:
    """All relationship checks of one child table: child keys are reduced first."""
    entries = [F.struct(F.lit(c.name).alias("check"),
                        F.when(F.col(c.columns[0]).isNotNull(),
                               _key_text([F.col(c.columns[0])])).alias("key"))
               for c in checks]
    child = (table.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
             .where(F.col("key").isNotNull())
             .groupBy("check", "key").agg(F.count(F.lit(1)).alias("_n")))
    parents = None
    for c in checks:
        p = tables[c.parent].select(F.lit(c.name).alias("check"),
                                    _key_text([F.col(c.parent_column)]).alias("key"))
        parents = p if parents is None else parents.unionByName(p)
    orphans = child.join(parents.distinct(), ["check", "key"], "left_anti")
    return _per_check(table_name, checks, orphans,
                      lambda c: F.sum(F.when(F.col("check") == F.lit(c.name), F.col("_n"))
                                      .otherwise(F.lit(0))))


def _per_check(table_name: str, checks: list[Check], found: DataFrame, measure) -> DataFrame:
    """One row per listed check from a single one-row aggregate (0 where nothing was found)."""
    counts = found.agg(*[F.coalesce(measure(c), F.lit(0)).alias(f"c{i}")
                         for i, c in enumerate(checks)])
    return _long(table_name, checks, counts)


def _long(table_name: str, checks: list[Check], one_row: DataFrame) -> DataFrame:
    cols = [f"c{i}" for i in range(len(checks))]
    long = one_row.unpivot([], cols, "_i", "failures")
    names = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(f"c{i}"), F.lit(c.name))])
    return long.select(F.lit(table_name).alias("table_name"), names[F.col("_i")].alias("check"),
                       F.col("failures").cast("long").alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run ``checks`` over named ``tables``: one row (table_name, check, failures, status) each.

    Per table at most three passes: one aggregate for the row-level checks,
    one stacked aggregate for the key checks, one reduced anti join for the
    relationship checks.
    """
    parts: list[DataFrame] = []
    grouped: dict[tuple[str, str], list[Check]] = {}
    for check in checks:
        if not check.enabled:
            continue
        family = {"not_null": "row", "accepted": "row", "unique": "key",
                  "unique_combination": "key", "relationship": "parent"}.get(check.kind)
        if family is None:
            raise ValueError(f"unknown check kind {check.kind!r}")
        grouped.setdefault((check.table, family), []).append(check)
    for (table, family), group in grouped.items():
        if family == "key":
            parts.append(_key_failures(table, tables[table], group))
        elif family == "parent":
            parts.append(_orphan_failures(table, tables[table], group, tables))
        else:
            agg = tables[table].agg(*[_row_level(c).alias(f"c{i}") for i, c in enumerate(group)])
            parts.append(_long(table, group, agg))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                          .otherwise(F.lit("fail")))
