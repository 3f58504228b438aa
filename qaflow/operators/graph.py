"""Connected components of an undirected graph held as DataFrames.

Every vertex is tied to the smallest vertex it knows of, first for the neighbours
above it, then for those below it, until the graph is a set of stars around the
smallest vertex of each component.  Paths shrink at each step, so the number of
rounds grows with the logarithm of the longest path.  Vertices are reduced to
minima before any shuffle, and each round is checkpointed to the shared folder, so
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qaflow.session import shared_dir


def _tied_above(edges: DataFrame) -> DataFrame:
    """Tie each vertex's larger neighbours to the smallest vertex among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def _tied_below(edges: DataFrame) -> DataFrame:
    """Tie each vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return least.select("src", F.col("least").alias("dst")).unionByName(others).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``src`` and ``dst``: each vertex that has an edge to a smaller vertex of its component, with the smallest one."""
    shared_dir(edges.sparkSession)  # checkpoints need the shared folder to be set
    stars = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    print_of = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
    before = print_of(stars)
    while before[0]:
        stars = _tied_below(_tied_above(stars)).checkpoint()
        now = print_of(stars)
        if now == before:
            break
        before = now
    return stars


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """vertex, component (the smallest vertex of its component), size.

    ``vertices`` has one column ``vertex``; ``edges`` has ``src`` and ``dst``.
    """
    stars = component_stars(edges).select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    labels = (vertices.select("vertex").distinct().join(stars, "vertex", "left")
              .select("vertex", F.coalesce("component", "vertex").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "component").select("vertex", "component", "size")
