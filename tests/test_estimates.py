"""Estimating queries against exact brute-force answers and their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import duck_frame
from redress import jobs
from redress.plans.oracle import STAGING_CTE, _with


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


def star_frame(spark, folder, sql):
    """Exact answers from the star's own tables."""
    w = jobs._wh(spark, str(folder))
    for name, table in {"fact": w.fact, "dim_company": w.dim_company, "dim_product": w.dim_product}.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql).toPandas()


def test_distinct_companies_within_bounds(spark, folder):
    got = {r["month_start_date"]: r for r in
           jobs.approx_monthly_distinct_companies(spark, str(folder)).collect()}
    exact = duck_frame(folder, _with(STAGING_CTE) + """
        SELECT date_trunc('month', received_date)::date AS m, count(*) AS n,
               count(DISTINCT company_name_raw) AS d FROM staged GROUP BY 1""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[rec.m.date() if hasattr(rec.m, "date") else rec.m]
        assert row["complaint_count"] == rec.n
        if rec.d < 100:
            assert row["approx_companies"] == rec.d
        else:
            assert abs(row["approx_companies"] - rec.d) <= 0.05 * rec.d


def test_days_quantiles_within_rank_error(spark, folder):
    got = {r["product_group"]: r for r in jobs.approx_days_quantiles(spark, str(folder)).collect()}
    values = star_frame(spark, folder, """
        SELECT p.product_group, f.days_to_company AS v FROM fact f
        LEFT JOIN dim_product p ON f.product_key = p.product_key
        WHERE f.days_to_company IS NOT NULL""")
    for group, frame in values.groupby(values["product_group"].fillna("<none>"), dropna=False):
        key = None if group == "<none>" else group
        v = sorted(frame["v"].tolist())
        n = len(v)
        row = got[key]
        assert row["n"] == n
        for q, col in [(0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")]:
            positions = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert positions, (group, col)
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1)


def test_heavy_companies_bounds(spark, folder):
    got = {r["company_name"]: r for r in jobs.approx_heavy_companies(spark, str(folder)).collect()}
    exact = star_frame(spark, folder, """
        SELECT c.company_name, count(*) AS n FROM fact f
        JOIN dim_company c ON f.company_key = c.company_key GROUP BY 1""")
    total = exact["n"].sum()
    for rec in exact.itertuples():
        if rec.n >= 0.011 * total:
            assert rec.company_name in got
        if rec.n < 0.009 * total:
            assert rec.company_name not in got
        if rec.company_name in got:
            row = got[rec.company_name]
            assert abs(row["approx_count"] - rec.n) <= 0.001 * total
            assert abs(row["share"] - rec.n / total) <= 0.001


def test_relief_propensity_quality(spark, folder):
    scored = jobs.relief_propensity(spark, str(folder)).toPandas()
    labels = star_frame(spark, folder, """
        SELECT complaint_id, bool_or(got_relief) AS label FROM fact
        WHERE got_relief IS NOT NULL AND response_bucket <> 'in_progress'
          AND received_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-06'
        GROUP BY complaint_id""")
    both = scored.merge(labels, on="complaint_id")
    assert len(both) == len(labels) == len(scored)
    assert scored["relief_probability"].between(0, 1).all()
    assert abs(both["relief_probability"].mean() - both["label"].astype(float).mean()) <= 0.03
    ranks = both["relief_probability"].rank()
    pos = both["label"].astype(bool)
    n_pos, n_neg = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.65, auc


def test_name_groups_match_union_find(spark, folder):
    import regex
    got = jobs.name_variant_groups(spark, str(folder)).toPandas()
    names = duck_frame(folder, _with(STAGING_CTE) +
                       " SELECT DISTINCT company_name_raw AS n FROM staged "
                       "WHERE company_name_raw IS NOT NULL")["n"].tolist()
    overrides = duck_frame(folder, "SELECT * FROM name_overrides")
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(s):
        return regex.sub(r"[^\p{L}\p{Nd}]", "", s.upper())

    by_form: dict[str, str] = {}
    for n in names:
        f = norm(n)
        if f in by_form:
            union(n, by_form[f])
        else:
            by_form[f] = n
    by_canon: dict[str, str] = {}
    present = set(names)
    for o in overrides.itertuples():
        if o.variant_name is None or o.canonical_name is None:
            continue
        for n in names:
            if n.upper() == o.variant_name.upper():
                if o.canonical_name in present:
                    union(n, o.canonical_name)
                if o.canonical_name in by_canon:
                    union(n, by_canon[o.canonical_name])
                else:
                    by_canon[o.canonical_name] = n
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expect = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert len(got) == len(expect)
    for rec in got.itertuples():
        assert (rec.group_name, rec.group_size) == expect[rec.company_name_raw]


def test_forecast_covers_every_group(spark, folder):
    out = jobs.volume_forecast(spark, str(folder)).toPandas()
    groups = duck_frame(folder, "SELECT DISTINCT product_group FROM product_groups")
    assert set(out["product_group"]) <= set(groups["product_group"])
    assert (out["forecast_count"] >= 0).all()
    assert out.groupby("product_group").size().eq(6).all()
    assert pd.Series(out["month_start_date"]).min() > pd.Timestamp("2026-07-01").date()
