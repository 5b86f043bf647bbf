"""Connected components of long chains and of hubs."""

from __future__ import annotations

from redress.operators.components import connected_components
from redress.plans.reporting import zip3_summary


def test_chain_hub_and_lone_vertices(spark):
    chain = [(k, k + 1) for k in range(300)]
    hub = [(1000, k) for k in range(1001, 1100)]
    edges = spark.createDataFrame(chain + hub + [(5, 5)], "src long, dst long")
    names = [*range(301), *range(1000, 1100), 2000]
    vertices = spark.createDataFrame([(k, None if k % 2 else f"v{k:04d}") for k in names], "id long, label string")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {k: "v0000" if k < 301 else "v1000" if k < 2000 else "v2000" for k in names}


def test_zip_with_a_line_break_is_not_five_digits(spark):
    rows = spark.createDataFrame([("CA", "12345"), ("CA", "12345\n"), ("CA", "123XX"), ("CA", "1"), ("CA", None)],
                                 "state_code string, zip_code string")
    assert [tuple(r) for r in zip3_summary(rows).collect()] == [("CA", "123", 3, 2)]
