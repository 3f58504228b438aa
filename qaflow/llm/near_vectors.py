"""Near-duplicate embeddings: spherical k-means cells, cosines within a cell, one vector kept of each group.

Centroids are fitted on a bounded sample; every vector is then assigned.  A vector near
a border is also shown to the cells beyond it.  Two vectors of cosine ``least`` or more
lie so close together that neither can be farther from the border between their cells,
so no link is lost.  Equal vectors are compared once, with their number as weight.
A full cell is cut into blocks, and each pair of them is compared on its own, so no task holds a whole cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaflow.llm.text import hashed_sample, store
from qaflow.operators.graph import component_stars
from qaflow.sources.tables import spread, table_path

LEAST_COSINE = 0.98
CELL_VECTORS = 2_000        # wanted in a cell
BLOCK_VECTORS = 2_000       # of a cell, about; two blocks are compared at a time
MOST_CELLS = 4_096          # bounds the broadcast centroids
_ROWS = 256                 # vectors whose cosines are held at once


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """``k`` unit centroids, or fewer if there are fewer vectors."""
    k = min(k, len(vectors))
    centroids = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(rounds if k > 1 else 0):
        cell = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def set_apart(centroids: np.ndarray, least: float) -> np.ndarray:
    """The centroids without those that would link with an earlier one: a cluster so narrow stays in one cell."""
    kept = np.ones(len(centroids), bool)
    for i in range(len(centroids)):
        if kept[i]:
            kept[i + 1:] &= centroids[i + 1:] @ centroids[i] < least * np.linalg.norm(centroids[i])
    return centroids[kept]


def cells_of(vectors: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and for every cell whether the vector is within ``reach`` of it."""
    near = vectors @ centroids.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-12))
    border = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
    return home, border <= reach


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def compare_blocks(vectors: np.ndarray, weights: np.ndarray, second: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the weight of those it links with, and the place of a fixed one it hangs together with.

    ``second`` tells the vectors of the second block, which are compared with those of the first only; without it
    there is one block, whose vectors are compared with each other.
    """
    root = np.arange(len(vectors))
    links = np.zeros(len(vectors), np.int64)
    askers, asked = (root, root) if second is None else (np.flatnonzero(~second), np.flatnonzero(second))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    others = vectors[asked].T
    for at in range(0, len(askers), _ROWS):
        some = askers[at:at + _ROWS]
        linked = vectors[some] @ others >= least
        if second is None:
            linked[np.arange(len(some)), some] = False
        else:
            links[asked] += weights[some] @ linked
        links[some] = linked @ weights[asked]
        for i, row in zip(some.tolist(), linked, strict=True):
            for other in np.unique(root[asked[row]]).tolist():
                a, b = top(i), top(other)
                root[max(a, b)] = min(a, b)
    return links, np.array([top(i) for i in range(len(vectors))], np.int64)


def paired_blocks(shown: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The vectors of each cell (``label, width, cell``) once for every pair ``low, high`` of blocks that theirs is in, with their ``block``."""
    cell = ["label", "width", "cell"]
    blocks = shown.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / block_vectors).cast("int").alias("blocks"))
    return (shown.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = LEAST_COSINE, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine, in double precision, is at
    least ``least``.  A vector that is null, empty or zero, or that holds a null or a value that is no finite
    number, links with nothing, nor does one without label or one of another length.
    ``component_id`` is the smallest id reachable by links, and that vector is kept.
    Only the three named columns are read; ids must be distinct.
    """
    spark = rows.sparkSession
    given = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    proper = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists("vector", lambda x: x != 0)
    usable = given.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(proper)
    distinct = store(usable.groupBy("label", F.size("vector").alias("width"), "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "vectors")

    reach = float(np.sqrt(2 - 2 * least)) + 1e-9
    centroids = {}
    for group in distinct.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels")).collect():
        sample = hashed_sample(distinct.where(F.col("width") == group.width), "id", 20_000).select("vector").toArrow()
        vectors = _unit(_matrix(sample.column("vector")))
        centroids[group.width] = set_apart(spherical_kmeans(vectors, min(MOST_CELLS, -(-group.n // (group.labels * cell_vectors)))), least)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                home, near = cells_of(_unit(_matrix(own.column(2))), shared.value[width], reach)
                row, cell = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([*own.take(pa.array(row)).columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell)],
                                                 ["label", "width", "vector", "id", "weight", "cell", "home"])

    kind = dict(distinct.dtypes)["label"]
    shown = store(distinct.mapInArrow(assign, f"label {kind}, width int, vector array<double>, id bigint, weight bigint, cell int, home boolean"), "cells")

    def compare(pair: tuple, blocks: pa.Table) -> pa.Table:
        low, high = (key.as_py() for key in pair[3:])
        ids, home = blocks.column("id").to_numpy(), blocks.column("home").to_numpy()
        links, root = compare_blocks(_unit(_matrix(blocks.column("vector"))), blocks.column("weight").to_numpy(),
                                     blocks.column("block").to_numpy() == high if low < high else None, least)
        links = np.where(home, links, 0)         # a vector's links are counted in its own cell
        told = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"id": ids[told], "links": links[told], "tied": ids[root][told]})

    found = store(paired_blocks(shown, block_vectors).groupBy("label", "width", "cell", "low", "high")
                  .applyInArrow(compare, "id bigint, links bigint, tied bigint"), "links")
    stars = component_stars(found.select(F.col("id").alias("src"), F.col("tied").alias("dst")))
    classes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(stars.select(F.col("src").alias("id"), F.col("dst").alias("component")), "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    # Joined on the vector itself, since equal ones were compared as one.
    linked = usable.join(classes, ["label", "vector"]).select("id", "n_links", "component")
    out = given.select("id").join(linked, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)      # squares of the largest values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors in the ``embeddings`` table."""
    return link_vectors(spread(spark.read.parquet(table_path(folder, "embeddings"))))
