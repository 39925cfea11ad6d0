"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to every filter whose direction it
exceeds a threshold in.  Near vectors exceed the same ones.  Filters come as
random product codes: a vector is rotated and cut in two, and each pair of
codewords, one for either half, makes a direction.  A vector's filters are then
listed from its products with the codewords alone, without trying all pairs.
Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.components import connected_components
from searchtally.llm.shared import cut_lineage
from searchtally.sources.tables import read_table

MIN_COSINE = 0.98
# Independent codes: two vectors at that cosine share a filter of one code with
# a probability of about 0.88, and of some code with more than 0.999.
CODES = 4
FILTERS_PER_CODE = 16
SMALLEST_DIMENSION = 16
# Products of vectors and codewords in memory together.
PRODUCTS_AT_ONCE = 1 << 22
# Links that a task sums up together.
LINKS_AT_ONCE = 1 << 20


class CapFilters:
    """The filters of vectors of one dimension; the same for the same arguments."""

    def __init__(self, dimension: int, codewords: int, codes: int = CODES, per_code: int = FILTERS_PER_CODE):
        rng = np.random.default_rng(dimension)
        self.dimension, self.codewords = dimension, codewords
        size = max(dimension + dimension % 2, SMALLEST_DIMENSION)
        probes = self._unit(rng.normal(size=(200, size)))
        # The codes differ in their rotations and share their codewords.
        self.words = [self._unit(rng.normal(size=(codewords, size // 2))).astype(np.float32) for _ in range(2)]
        # The sum of the i-th and j-th largest products has i * j - 1 others above it, so these hold the largest of all.
        most = np.arange(1, min(codewords, 40 * per_code) + 1)
        i, j = np.nonzero(most[:, None] * most <= 40 * per_code)
        self.codes = []
        for _ in range(codes):
            rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
            first, second = (-np.sort(-products, axis=1) for products in self._products(probes, rotation))
            sums = np.sort((first[:, i] + second[:, j]).ravel())
            # The threshold that random vectors exceed in per_code filters on average.
            self.codes.append((rotation, sums[-min(per_code * len(probes), len(sums))]))

    @staticmethod
    def _unit(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def _products(self, x: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
        halves = np.split((x @ rotation[:x.shape[1]]).astype(np.float32), 2, axis=1)
        return [half @ words.T for half, words in zip(halves, self.words)]

    def of(self, x: np.ndarray) -> list[list[int]]:
        """Numbers of the filters that each of the unit vectors ``x`` exceeds."""
        at_once = max(1, PRODUCTS_AT_ONCE // self.codewords)
        return [row for start in range(0, len(x), at_once) for row in self._of_some(x[start:start + at_once])]

    def _of_some(self, x: np.ndarray) -> list[list[int]]:
        found: list[list[int]] = [[] for _ in x]
        for code, (rotation, threshold) in enumerate(self.codes):
            for row, first, second in zip(found, *self._products(x, rotation)):
                a = np.flatnonzero(first >= threshold - second.max())
                b = np.flatnonzero(second >= threshold - first.max())
                i, j = np.nonzero(first[a][:, None] + second[b] >= threshold)
                row += ((code * self.codewords + a[i]) * self.codewords + b[j]).tolist()
        return found


@lru_cache(maxsize=8)
def cap_filters(dimension: int, codewords: int) -> CapFilters:
    """The filters that the tasks of a Python process share."""
    return CapFilters(dimension, codewords)


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_filters(vector: Column | str, codewords: int) -> Column:
    """The filters of a column of non-zero, finite vectors, as an array of bigint."""
    @F.pandas_udf("array<long>")
    def filters(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for size, same in vectors.groupby(vectors.map(len)):
            for at, found in zip(same.index, cap_filters(size, codewords).of(_unit_rows(same))):
                out[at] = found
        return out

    return filters(vector)


def cosines(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Cosines of non-zero vectors with those of equal length beside them, in double precision."""
    out = np.zeros(len(a))
    for places in a.groupby(a.map(len).to_numpy()).indices.values():
        out[places] = (_unit_rows(a.iloc[places]) * _unit_rows(b.iloc[places])).sum(axis=1)
    return out


def _smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ..., the smallest one that links between ``a`` and ``b`` lead to."""
    root = np.arange(nodes)
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):
            np.minimum.at(root, end, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def summarise_links(links: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b, a_copies, b_copies) as one row for each node: (node, others, root),
    the copies that it links to and the smallest node that these links lead to."""
    nodes, ends = np.unique(links[["a", "b"]].to_numpy().T, return_inverse=True)
    a, b = ends.reshape(2, -1)
    others = np.bincount(a, links["b_copies"], len(nodes)) + np.bincount(b, links["a_copies"], len(nodes))
    return pd.DataFrame({"node": nodes, "others": others.astype(np.int64), "root": nodes[_smallest_reachable(a, b, len(nodes))]})


def near_vector_links(classes: DataFrame, codewords: int, min_cosine: float = MIN_COSINE) -> DataFrame:
    """What links vectors with at least ``min_cosine``: rows (node, others, root).

    ``classes`` has node, label, vector and copies, all vectors of a label different.
    The sum of ``others`` is the number of copies a node links to, and the pairs
    (node, root) connect what the links connect.  Links are summed up by the tasks that
    find them, so that a group of near vectors passes on few rows, not one for each pair.
    """
    listed = cut_lineage(classes.select("node", "label", F.size("vector").alias("dimension"),
                                        F.explode(vector_filters("vector", codewords)).alias("filter")))
    key = ["label", "dimension", "filter"]
    pairs = (listed.withColumnRenamed("node", "a").join(listed.withColumnRenamed("node", "b"), key)
             .filter("a < b").select("a", "b").distinct())
    ends = {n: classes.select(F.col("node").alias(n), F.col("vector").alias(f"{n}_vector"), F.col("copies").alias(f"{n}_copies"))
            for n in ("a", "b")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            near = cosines(batch["a_vector"], batch["b_vector"]) >= min_cosine
            found.append(batch.loc[near, ["a", "b", "a_copies", "b_copies"]])
            size += len(found[-1])
            if size >= LINKS_AT_ONCE:
                yield summarise_links(pd.concat(found))
                found, size = [], 0
        if size:
            yield summarise_links(pd.concat(found))

    return pairs.join(ends["a"], "a").join(ends["b"], "b").mapInPandas(compare, "node long, others long, root long")


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and group of every vector: (vec_id, n_links, component_id, kept).

    Vectors with the same label link when their cosine is at least
    ``min_cosine``.  ``n_links`` counts the others linked directly, equal
    vectors included, which are handled as one; ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the row with that id.  A row
    links with nothing if its label is null, or its vector is null, empty, zero
    or has null or non-finite components.  Vectors of different length never
    link.  Other columns are left out, and no vectors give no rows.
    """
    rows = vectors.select(vectors[id_col].alias("vec_id"), vectors[label_col].alias("label"),
                          F.transform(vectors[vector_col], lambda x: x.cast("double")).alias("vector"))
    sound = F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    stored = cut_lineage(rows.withColumn("vector", F.when(sound, F.col("vector"))))
    usable = stored.filter("vector is not null")
    classes = cut_lineage(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
                          .withColumn("node", F.monotonically_increasing_id()))
    # As many filters as vectors keep the number of vectors in each alike at any size.
    codewords = max(64, math.isqrt(4 * classes.count()))
    links = cut_lineage(near_vector_links(classes.select("node", "label", "vector", "copies"), codewords, min_cosine))
    linked = links.groupBy("node").agg(F.sum("others").alias("others"))
    grouped = (classes.join(linked, "node", "left").join(connected_components(links.select("node", "root")), "node", "left")
               .select("label", "vector", "copies", "others", "smallest", F.coalesce("component_id", "node").alias("root")))
    names = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(names, "root").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    found = usable.join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = stored.filter("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(read_table(spark, base, "embeddings"))
