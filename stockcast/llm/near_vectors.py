"""Near-duplicate embeddings by exact cosine, with most of the work in 8-bit integers.

Vectors of one label are dealt into tiles, and each pair of tiles is compared
in one task. The vectors, scaled to length one, are rounded to integers of -127
to 127. Each keeps the length of what rounding took from it. By the
Cauchy-Schwarz inequality these lengths bound how far the integer product can
be from the cosine, so only pairs that may reach the threshold are computed
again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.common import read_table
from stockcast.llm.components import connected_components
from stockcast.session import reuse, ship_package

#: Vectors in a tile, and how many of its rows are multiplied at once.
TILE, ROWS = 4096, 512
#: Products of 8-bit integers stay exact in single precision up to so many dimensions.
EXACT_DIMENSIONS = (1 << 24) // 127**2
#: More than the rounding of the few floating-point steps around the integer products.
SLACK = 1e-6


class Quantised:
    """Unit vectors, their 8-bit integers, the scale of each and the length of its rounding error."""

    def __init__(self, vectors: np.ndarray):
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.scale = 127 / np.abs(self.units).max(axis=1)
        self.integers = np.rint(self.units * self.scale[:, None]).astype("int8")
        self.error = np.linalg.norm(self.units - self.integers / self.scale[:, None], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of two int8 matrices, by single-precision multiplication."""
    total = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(i, i + EXACT_DIMENSIONS)
        total += a[:, part].astype("float32") @ b[:, part].astype("float32").T
    return total


def linked(a: Quantised, rows: slice, b: Quantised, threshold: float) -> np.ndarray:
    """Which of some rows of ``a`` have a cosine of at least ``threshold`` with which rows of ``b``."""
    about = products(a.integers[rows], b.integers) / (a.scale[rows, None] * b.scale)
    error = a.error[rows, None] + (1 + a.error[rows, None]) * b.error + SLACK
    i, j = np.nonzero(about + error >= threshold)
    near = np.zeros(about.shape, bool)
    step = max(1, (1 << 22) // a.units.shape[1])
    for k in range(0, len(i), step):
        x, y = i[k : k + step], j[k : k + step]
        near[x, y] = np.einsum("ij,ij->i", a.units[rows][x], b.units[y]) >= threshold
    return near


def compare_tiles(ids: np.ndarray, tiles: np.ndarray, vectors: np.ndarray, threshold: float) -> pd.DataFrame:
    """Links within one tile or between two: per linked vector, how many, and the smallest id of its group here."""
    order = np.argsort(tiles, kind="stable")
    ids, all_vectors = ids[order], Quantised(vectors[order].astype("float64"))
    split = int(np.searchsorted(tiles[order], tiles.max())) if tiles.min() != tiles.max() else 0
    counts, group = np.zeros(len(ids), "int64"), np.arange(len(ids))
    for start in range(0, split or len(ids), ROWS):
        rows = slice(start, min(start + ROWS, split or len(ids)))
        near = linked(all_vectors, rows, all_vectors, threshold)
        if split:
            near[:, :split] = False
            counts += near.sum(axis=0)
        else:
            near[np.arange(rows.stop - start), np.arange(start, rows.stop)] = False
        counts[rows] += near.sum(axis=1)
        for i in np.flatnonzero(near.any(axis=1)):
            merged = np.arange(len(ids))
            joined = np.append(group[near[i]], group[start + i])
            merged[joined] = joined.min()
            group = merged[group]
    smallest = np.full(len(ids), np.iinfo("int64").max)
    np.minimum.at(smallest, group, ids)
    has = counts > 0
    return pd.DataFrame({"node": ids[has], "to": smallest[group[has]], "n": counts[has]})


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label", tile: int = TILE) -> DataFrame:
    """Per row: the key, ``n_links`` (other vectors of its label with cosine >= threshold), ``component`` and ``kept``.

    ``component`` is the smallest key that links lead to, the row's own
    included, and ``kept`` tells whether that is the row itself. Rows link with
    nothing if key, label or vector is null, or the vector is empty, all zero
    or has components that are null or not finite; only vectors of equal
    length are compared. Rows that repeat a key share the sum of their links.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & sound)
    usable = usable.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.size(vector).alias("length"), F.col(vector).alias("vector"))
    sizes = usable.groupBy("label", "length").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = usable.join(sizes, ["label", "length"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    facing = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    facing = facing.select("label", "length", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "id", "tile", "vector")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return compare_tiles(group["id"].to_numpy(), group["tile"].to_numpy(), np.stack(group["vector"].to_list()), threshold)

    links = reuse(facing.groupBy("label", "length", "low", "high").applyInPandas(compare, "node long, to long, n long"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("node", "to"), "node", "to")
    found = vectors.select(F.col(key)).join(counts, F.col(key) == counts["node"], "left").drop("node")
    found = found.join(groups, F.col(key) == groups["node"], "left").select(key, F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", key).alias("component"))
    return found.withColumn("kept", F.col(key).eqNullSafe(F.col("component")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label; the first vector of each group is kept."""
    return near_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")).withColumnRenamed("component", "component_id")
