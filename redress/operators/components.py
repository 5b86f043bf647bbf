"""Connected components by alternating stars.

Every round links each vertex's greater neighbours to the least one it knows,
then its lesser neighbours likewise. That keeps components together while
paths shorten by about half a round, so a chain of hundreds of links resolves
in around ten rounds, and it never emits pairs between the neighbours of a
vertex. Rounds go on until no link changes; each is written to shared storage,
so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.operators.joins import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each vertex, on one side of it, to the least of them."""
    if large:
        around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = around.groupBy("src").agg(F.min("dst").alias("_least"))
        moved = (around.where(F.col("dst") > F.col("src")).join(least, "src")
                 .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")))
    else:  # links lead from the greater vertex to the lesser one
        least = links.groupBy("src").agg(F.min("dst").alias("_least"))
        moved = (links.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
                 .unionByName(least.select("src", F.col("_least").alias("dst"))))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(id, root)`` for every vertex that isn't the least of its component."""
    links = materialize(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    before, now = None, digest(links)
    while now != before:
        links = materialize(_star(_star(links, large=True), large=False))
        before, now = now, digest(links)
    return links.select(F.col("src").alias("id"), F.col("dst").alias("root"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id, label)`` and ``edges(src, dst)`` -> ``(id, component)``.

    ``component`` is the least non-NULL ``label`` reachable from the vertex.
    Edges are taken in both directions.
    """
    rooted = (vertices.join(component_roots(edges), "id", "left")
              .select("id", "label", F.coalesce("root", "id").alias("root")))
    labels = rooted.groupBy("root").agg(F.min("label").alias("component"))
    return rooted.join(labels, "root").select("id", "component")
