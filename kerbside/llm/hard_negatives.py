"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor and one of its positives (near rows of the same label), hard negatives are the rows
of other labels that score a little less than the positive. Vectors are sorted into tiles along
the coordinate that varies most, and each task packs its tile into an R-tree by the
sort-tile-recursive method. The bounding box of a node limits the inner product of an anchor
with all vectors below it, coordinate by coordinate; a best-first queue opens the most promising
node next and drops those that lie outside the wanted scores or below the worst one already found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kerbside.llm.texts import stored

LEAF, FAN = 256, 8
# Vectors that a task holds at most, and queries that it searches for together.
TILE_ROWS, BLOCK = 1 << 18, 512


class Tree(NamedTuple):
    """Rows in packed order with their boxes: ``boxes[0]`` those of leaves, each next level joining
    ``FAN`` boxes of the one before."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray]]


class Queries(NamedTuple):
    """Anchors with the scores they look for; ``same`` asks for rows of the anchor's own label."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def packed_order(rows: np.ndarray) -> np.ndarray:
    """Order in which every ``LEAF`` successive rows lie close together. The rows are sorted by their
    widest coordinate and cut into slabs of whole leaves, and each slab by its next widest one."""

    def pack(index: np.ndarray, free: np.ndarray) -> list[np.ndarray]:
        leaves = -(-len(index) // LEAF)
        if leaves <= 1 or not len(free):
            return [index]
        part = rows[np.ix_(index, free)]
        widest = np.ptp(part, axis=0).argmax()
        index = index[np.argsort(part[:, widest], kind="stable")]
        slab = LEAF * -(-leaves // math.ceil(leaves ** (1 / len(free)) - 1e-9))
        rest = np.delete(free, widest)
        return [leaf for a in range(0, len(index), slab) for leaf in pack(index[a:a + slab], rest)]

    return np.concatenate(pack(np.arange(len(rows)), np.arange(rows.shape[1])))


def packed_tree(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Tree:
    order = packed_order(rows)
    rows = rows[order]
    starts = np.arange(0, len(rows), LEAF)
    boxes = [(np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts))]
    while len(boxes[-1][0]) > FAN:
        low, high = boxes[-1]
        starts = np.arange(0, len(low), FAN)
        boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
    return Tree(ids[order], labels[order], rows, boxes)


def best_rows(tree: Tree, asked: Queries, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``most`` best rows of the tree for each query, ties to smaller ids."""
    n = len(asked.ids)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    worst = asked.low.astype(np.float64)
    up, down = np.maximum(asked.rows, 0), np.minimum(asked.rows, 0)
    queue = []

    def push(level: int, nodes: range, of: np.ndarray) -> None:
        low, high = (side[nodes.start:nodes.stop].T for side in tree.boxes[level])
        least, top = up[of] @ low + down[of] @ high, up[of] @ high + down[of] @ low
        for k, node in enumerate(nodes):
            open_ = (top[:, k] >= worst[of]) & (least[:, k] <= asked.high[of])
            if open_.any():
                heapq.heappush(queue, (-top[open_, k].max(), level, node, of[open_], top[open_, k]))

    push(len(tree.boxes) - 1, range(len(tree.boxes[-1][0])), np.arange(n))
    while queue:
        _, level, node, of, top = heapq.heappop(queue)
        of = of[top >= worst[of]]
        if not len(of):
            continue
        if level:
            push(level - 1, range(node * FAN, min((node + 1) * FAN, len(tree.boxes[level - 1][0]))), of)
            continue
        rows = slice(node * LEAF, (node + 1) * LEAF)
        scores = asked.rows[of] @ tree.rows[rows].T
        fits = (scores >= worst[of, None]) & (scores <= asked.high[of, None])
        fits &= (tree.labels[rows] == asked.labels[of, None]) == asked.same
        fits &= tree.ids[rows] != asked.ids[of, None]
        i, j = np.nonzero(fits)
        query, ids, score = (np.concatenate(c) for c in zip(found, (of[i], tree.ids[rows][j], scores[i, j]), strict=True))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < most
        found = (query[keep], ids[order][keep], score[order][keep])
        full = place == most - 1
        worst[query[full]] = np.maximum(worst[query[full]], score[order][full])
    return found


def whole_rows(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as whole numbers, kept as floats: their sums are exact below 2^53."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    size = pa.compute.list_value_length(batch["vec"]).to_numpy()
    for length in np.unique(size):
        yield int(length), batch.filter(pa.array(size == length))


def in_runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Successive rows of one tile that are all queries or all vectors."""
    tile, query = batch["tile"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(tile, prepend=tile[:1] - 1) | np.diff(query.astype(int), prepend=0))
    for a, b in zip(cuts, [*cuts[1:], len(tile)], strict=True):
        yield int(tile[a]), bool(query[a]), batch.slice(a, b - a)


def search_tiles(tiles: DataFrame, count: int, queries: DataFrame, most: int, same: bool, scale: int) -> DataFrame:
    """(id, positive, found, score) of the ``most`` best rows for each query (id, positive).

    Every query visits every tile. A task gets the vectors of a tile first, packs them, and then
    takes the queries as they come, so it never holds more than a tile and one batch.
    """
    asked = queries.withColumns({"query": F.lit(True), "tile": F.explode(F.sequence(F.lit(0), F.lit(count - 1)))})
    none = {c: F.lit(None).cast("long") for c in ("positive", "low", "high")}
    both = tiles.withColumns({"query": F.lit(False), **none}).unionByName(asked)

    def answers(trees: dict[int, Tree], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for length, part in by_length(batch):
            for a in range(0, part.num_rows if length in trees else 0, BLOCK):
                some = part.slice(a, BLOCK)
                ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
                low, high = (some[c].fill_null(end).to_numpy() for c, end in (("low", -(2**62)), ("high", 2**62)))
                query, found, score = best_rows(
                    trees[length], Queries(ids, labels, whole_rows(some["vec"], scale), low, high, same), most
                )
                positive = some["positive"].take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[query]), positive, pa.array(found), pa.array(score.astype(np.int64))],
                    ["id", "positive", "found", "score"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, trees = None, [], {}
        for batch in batches:
            for tile, query, part in in_runs(batch):
                if tile != at:
                    at, held, trees = tile, [], {}
                if not query:
                    held.append(part)
                    continue
                if held:
                    whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    held = []
                    for length, rows in by_length(whole):
                        trees[length] = packed_tree(rows["id"].to_numpy(), rows["label"].to_numpy(), whole_rows(rows["vec"], scale))
                yield from answers(trees, part)

    found = (
        both.repartition(count, "tile").sortWithinPartitions("tile", "query")
        .mapInArrow(run, "id long, positive long, found long, score long")
    )
    rank = F.row_number().over(W.partitionBy("id", "positive").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most)


def in_tiles(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with a ``tile`` of 0 to below ``count``: equal shares along the coordinate that varies
    most. Rows with one value there are dealt over all tiles that the value reaches into."""
    spread = rows.select(F.posexplode("vec")).groupBy("pos").agg(F.var_pop("col").alias("spread"))
    widest = spread.orderBy(F.desc("spread"), "pos").first()
    place = rows.withColumn("at", F.coalesce(F.get("vec", F.lit(widest.pos if widest else 0)).cast("double"), F.lit(0.0)))
    cuts = place.approxQuantile("at", [k / count for k in range(1, count)], 1 / (8 * count)) if widest and count > 1 else []
    ends = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    first, last = (F.size(F.filter(ends, below)) for below in (lambda c: c < F.col("at"), lambda c: c <= F.col("at")))
    return place.withColumn("tile", (first + F.pmod(F.xxhash64("id"), last - first + 1)).cast("int")).drop("at")


def hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``anchor`` holds. A score is the inner product with the anchor
    after each component was multiplied by ``scale`` and rounded down; higher ones come first, ties by
    smaller id. An anchor's positives are its first ``positives`` other rows of the same label, and for
    each of them come the first ``negatives`` rows of other labels that score between ``low`` and
    ``high`` percent of it. An anchor or positive without such rows gives none.

    Rows with a null id, label or component, a null or empty vector, or a component that is not finite take no part.
    Only vectors of one length are compared. Rows with the anchor's id are never its partners; of
    several rows with one anchor's id the least by label and vector is the anchor, while as partners
    each counts. Ids and labels must be whole numbers; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vec"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = stored(rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vec") > 0) & finite), "vectors")
    count = max(4 * spark.sparkContext.defaultParallelism, -(-rows.count() // TILE_ROWS))
    tiles = stored(in_tiles(rows.drop("anchor"), count), "vector-tiles")
    least = rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row"))
    anchors = stored(least.select("id", "row.label", "row.vec"), "anchors")
    everything = {c: F.lit(None).cast("long") for c in ("positive", "low", "high")}
    near = stored(search_tiles(tiles, count, anchors.withColumns(everything), positives, True, scale), "positives")
    near = near.select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    # A repeated row is several positives with one id and score, which all have the same negatives.
    window = {"low": F.ceil(F.col("positive_score") * low / 100), "high": F.floor(F.col("positive_score") * high / 100)}
    asked = anchors.join(near.distinct().withColumns(window), "id")
    hard = search_tiles(tiles, count, asked.drop("positive_score"), negatives, False, scale)
    return near.distinct().join(hard, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
