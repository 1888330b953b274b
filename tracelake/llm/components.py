"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; nulls,
    repeats, loops and both directions are fine.

    Each round re-hangs every node's neighbours onto its smallest neighbour
    (first the larger neighbours, then the smaller ones), which halves long
    chains, until only stars remain.  Minima are taken by an aggregate and
    joined back, so a node with very many neighbours is never gathered in one
    place.
    """
    edges = _downhill(links.select("a", "b")).checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _downhill(both.join(smallest, "a").where("b > a").select(F.col("b"), F.col("m")))
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = _downhill(edges.join(smallest, "a").select("b", "m").union(smallest)).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _downhill(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` with a > b."""
    named = pairs.toDF("x", "y").where("x <> y")
    return named.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
