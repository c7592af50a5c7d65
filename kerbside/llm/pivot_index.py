"""Near copies among vectors, found with a pivot permutation index.

A few stored vectors serve as pivots. Every vector is described by the pivots it is nearest to;
vectors with a small angle between them have almost the same nearest pivots. The inverted lists
are kept for pairs of pivots, so two vectors meet in a list only if they share two pivots or
more, and only vectors that meet are compared.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.blocks import compare_in_blocks
from kerbside.llm.components import least_reachable
from kerbside.llm.texts import read_corpus
from kerbside.session import checkpointed

NEAREST = 5
MOST_PIVOTS = 4096
# Pivots have a smaller cosine than this with each other; so many times the wanted number are drawn to choose from.
APART = 0.9
DRAWS = 3


def unit_rows(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers that are not all zero."""
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.filter(F.col("label").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def pivot_pairs(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of all pairs among the nearest pivots of every row."""
    near = min(NEAREST, len(pivots))
    if near < 2:
        return np.zeros((len(rows), 1), np.int64)
    top = np.sort(np.argpartition(rows @ pivots.T, -near, axis=1)[:, -near:], axis=1).astype(np.int64)
    return np.stack([top[:, a] * len(pivots) + top[:, b] for a, b in itertools.combinations(range(near), 2)], axis=1)


def index_vectors(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Inverted lists: one row for every vector and pair of its nearest pivots."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in batches:
            size = batch["size"].to_numpy()
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                lists = pivot_pairs(unit_rows(part["vec"], width), shared.value[int(width)])
                n = lists.shape[1]
                rows = part.take(pa.array(np.repeat(np.arange(len(lists)), n)))
                own = pa.array(np.repeat(lists, n, axis=0).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, own, pa.array(lists.ravel())], [*rows.schema.names, "lists", "list"])

    return classes.mapInArrow(
        run, "label long, size int, first long, copies long, vec array<double>, lists array<long>, list long"
    )


def link_block(group: pa.Table, least: float) -> pa.RecordBatch:
    """For every vector of a piece: how many others it is linked with, and the least one it can
    reach in this piece. A pair that meets in several lists counts in the first of them."""
    first, copies, own = (group[c].to_numpy() for c in ("first", "copies", "own"))
    at, x, y = (group[c][0].as_py() for c in ("list", "x", "y"))
    rows = unit_rows(group["vec"], group["size"][0].as_py())
    lists = np.array(group["lists"].to_pylist())
    linked = rows @ rows.T >= least
    np.fill_diagonal(linked, False)
    count = np.zeros(len(rows), np.int64)
    for i in np.flatnonzero(linked.any(1)):
        j = np.flatnonzero(linked[i] & ((own != own[i]) | (x == y)))
        common = np.where(np.isin(lists[j], lists[i]), lists[j], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        count[i] = copies[j[common == at]].sum()
    root, before = first.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None], np.iinfo(np.int64).max).min(1))
    keep = linked.any(1)
    return pa.RecordBatch.from_arrays([pa.array(first[keep]), pa.array(root[keep]), pa.array(count[keep])], ["a", "b", "n"])


def keep_apart(rows: np.ndarray, most: int) -> np.ndarray:
    """The first rows, up to ``most``, that aren't close to one kept before. With many pivots inside
    a dense group, its vectors would have their nearest ones in almost random order."""
    kept, n = np.empty((min(most, len(rows)), rows.shape[1])), 0
    for row in rows:
        if n == len(kept):
            break
        if (kept[:n] @ row < APART).all():
            kept[n] = row
            n += 1
    return kept[:n]


def choose_pivots(classes: DataFrame, seed: int) -> dict[int, np.ndarray]:
    """Pivots for every vector length, drawn by the hash of their ids and kept apart: as many as the
    square root of the number of vectors, 64 at least and ``MOST_PIVOTS`` at most, or fewer if
    most vectors lie close together."""
    pivots = {}
    for size, n in classes.groupBy("size").count().collect():
        wanted = min(MOST_PIVOTS, max(64, math.isqrt(n)))
        drawn = classes.filter(F.col("size") == size).orderBy(F.xxhash64(F.lit(seed), "first"), "first").limit(DRAWS * wanted)
        pivots[size] = keep_apart(unit_rows(drawn.select("vec").toArrow()["vec"], size), wanted)
    return pivots


def near_copies(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.98, seed: int = 3,
) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same label and a cosine of ``least`` or more;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the row that has
    it. Equal vectors are compared as one and count as links of each other. Rows without a
    label, and vectors that are null, empty, zero or not finite, are linked with nothing, and so
    are vectors of different lengths. Labels and ids must be whole numbers; other columns are
    ignored. The index covers every row; a pair with fewer than two shared pivots is missed,
    which happens to few pairs at high cosines.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vec")
    )
    good = usable(rows)
    classes = checkpointed(
        good.groupBy("label", "vec").agg(F.min("id").alias("first"), F.count("id").alias("copies"))
        .select("label", F.size("vec").alias("size"), "first", "copies", "vec")
    )
    lists = index_vectors(classes, choose_pivots(classes, seed))
    found = checkpointed(compare_in_blocks(
        lists, ["label", "size", "list"], "first", lambda group: [link_block(group, least)], "a long, b long, n long"
    ))
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    roots = least_reachable(found.select("a", "b")).withColumnRenamed("node", "first")
    answer = classes.join(links, "first", "left").join(roots, "first", "left").select(
        "label", "vec", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("root")
    )
    out = rows.join(answer, ["label", "vec"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))


def run_vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_copies(read_corpus(spark, tables_dir, "embeddings"))
