"""Exact joins of texts by the Jaccard similarity of their word shingles, with PartEnum signatures.

A text's set holds the distinct runs of five words. Two sets as similar as asked differ in few
elements for their size. The domain of shingle hashes is therefore cut into so many groups that
at least one group holds next to no difference, and each group into a few parts; a signature is
what a set holds in some of the parts of a group. By the pigeonhole principle two similar sets
share at least one signature, so none is missed. Sets are compared only within bands of sizes
that can be similar at all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kerbside.llm.blocks import compare_in_blocks
from kerbside.llm.components import least_reachable
from kerbside.llm.texts import map_parts, map_texts, read_corpus, split_words, stored

# Similarity as a fraction: intersection * OF >= union * SHARE.
SHARE, OF = 80, 100
BAND_RATIO = 1.7
PARTS, OPEN_PARTS = 2, 1

# Bits of a sketch for each element of a set, at least; the sketches rule out most pairs before their sets are compared.
SKETCH_BITS = 4
# Smaller sets are similar to none but equal ones.
LEAST_SIZE = 4
PAIRS = 1 << 16
# Links of every set that the first pass looks for under each signature.
FIRST_LINKS = 4

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of several texts as (text, hash), in this order.

    Words are lower-cased in A-Z. A text with fewer than ``size`` words has all of them as its
    only shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    if not len(words.code):
        return words.row, np.zeros(0, np.uint64)
    each = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object))[words.code]
    count = np.bincount(words.row)
    left = np.cumsum(count)[words.row] - np.arange(len(each))
    place = count[words.row] - left
    starts = np.flatnonzero((left >= size) | ((place == 0) & (count[words.row] < size)))
    length = np.minimum(left[starts], size)
    shingle = length.astype(np.uint64)
    for k in range(size):
        on = length > k
        shingle[on] = mixed(shingle[on] * MIX + each[starts[on] + k])
    row = words.row[starts]
    order = np.argsort(shingle)
    order = order[np.argsort(row[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    row, shingle = row[order], shingle[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (np.diff(row) != 0) | (shingle[1:] != shingle[:-1])
    return row[fresh], shingle[fresh]


def most_different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most elements in which two similar sets of these sizes can differ."""
    return (a + b) * (OF - SHARE) // (OF + SHARE)


def band_starts(largest: int) -> np.ndarray:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(int(np.ceil(starts[-1] * BAND_RATIO)) + 1)
    return np.array(starts)


def signatures(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) of the sets given as (text, hash) in this order.

    A set takes part in the band of its size, and in the next one if sets there can still be
    similar to it. Signatures without an element say nothing and are left out, as long as the
    set has enough full groups to be found by those; a set that has not gives all of them, so
    that two such sets meet. Sets of fewer than ``LEAST_SIZE`` elements have none.
    """
    ids, first, size = np.unique(row, return_index=True, return_counts=True)
    large = size >= LEAST_SIZE
    ids, first, size = ids[large], first[large], size[large]
    if not len(ids):
        return row[:0], shingle[:0]
    starts = band_starts(int(size.max()))
    home = np.searchsorted(starts, size, side="right") - 1
    out_row, out_sign = [], []
    for step in (0, 1):
        band = home + step
        take = np.flatnonzero(size * OF >= starts[band] * SHARE) if step else np.arange(len(ids))
        if not len(take):
            continue
        band, n = band[take], size[take]
        top = np.ceil(starts[band] * BAND_RATIO).astype(np.int64)
        groups = most_different(top, top) // (OPEN_PARTS + 1)
        groups += 3 + groups // 50
        cells = groups * PARTS
        base = np.cumsum(cells) - cells
        owner = np.repeat(np.arange(len(take)), n)
        value = shingle[np.repeat(first[take] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        cell = base[owner] + ((value >> np.uint64(32)) * cells[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        runs = np.flatnonzero(np.diff(cell, prepend=-1))
        held = np.zeros(cells.sum(), np.uint64)
        held[cell[runs]] = np.add.reduceat(mixed(value), runs)
        held = held.reshape(-1, PARTS)
        owner = np.repeat(np.arange(len(take)), groups)
        full = np.bincount(owner, weights=(held != 0).sum(1) > OPEN_PARTS, minlength=len(take))
        partner = np.minimum(n * OF // SHARE, top)
        weak = full <= most_different(n, partner) // (OPEN_PARTS + 1)
        group = np.arange(len(owner)) - (base // PARTS)[owner]
        tag = (band[owner] << 40 | group << 8).astype(np.uint64)
        for k, parts in enumerate(itertools.combinations(range(PARTS), PARTS - OPEN_PARTS)):
            total = held[:, parts].sum(1, dtype=np.uint64)
            keep = (total != 0) | weak[owner]
            out_row.append(ids[take][owner[keep]])
            out_sign.append(mixed(total[keep] + mixed((tag[keep] + np.uint64(k)) * MIX)))
    return np.concatenate(out_row), np.concatenate(out_sign)


def set_keys(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, size and 64-bit key of every set that is not empty; equal sets have equal keys."""
    ids, first, size = np.unique(row, return_index=True, return_counts=True)
    total = np.add.reduceat(mixed(shingle), first) if len(row) else shingle
    return ids, size, mixed(total + size.astype(np.uint64)).view(np.int64)


def sketches(row: np.ndarray, shingle: np.ndarray) -> list[bytes]:
    """A sketch of every set that is not empty: for each of 64 or more cells, whether it holds an odd
    number of elements. Two sets differ in at least as many elements as their sketches in bits."""
    _, own, size = np.unique(row, return_inverse=True, return_counts=True)
    cells = 1 << np.maximum(np.ceil(np.log2(SKETCH_BITS * size)).astype(np.int64), 6)
    ends = np.cumsum(cells)
    at = (ends - cells)[own] + (shingle & (cells[own] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.zeros(cells.sum() // 8, np.uint8)
    np.bitwise_xor.at(odd, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return [odd[a:b].tobytes() for a, b in zip((ends - cells) // 8, ends // 8, strict=True)]


def folded(sketch: pa.ChunkedArray) -> np.ndarray:
    """Sketches as rows of equal length. A cell of a shorter sketch joins cells of a longer one."""
    words = [np.frombuffer(s, np.uint64) for s in sketch.to_pylist()]
    least = min(map(len, words))
    return np.stack([np.bitwise_xor.reduce(w.reshape(-1, least)) for w in words])


def text_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, ``n_shingles``, key of the set and its sketch."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        row, shingle = shingle_sets(part.column(1))
        ids, size, key = set_keys(row, shingle)
        n = part.num_rows
        sizes, keys, sketch = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, None)
        sizes[ids], keys[ids] = size, key
        sketch[ids] = sketches(row, shingle)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(sizes), pa.array(keys, mask=sizes == 0), pa.array(sketch, pa.binary())],
            ["id", "n_shingles", "key", "sketch"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, f"id {kind}, n_shingles long, key long, sketch binary", work)


def set_signatures(docs: DataFrame, text_col: str) -> DataFrame:
    """(signature, key) of every set. Each task gives those of equal sets only once, so that a
    text copied very often doesn't flood its signatures.

    Signatures are by far the most that a join moves, so they have 48 bits. Different ones that are equal
    by chance only lead to a few more comparisons.
    """

    def run(batches):
        seen = np.zeros(0, np.int64)
        for texts in batches:
            row, shingle = shingle_sets(texts.column(1))
            ids, _, key = set_keys(row, shingle)
            _, first = np.unique(key, return_index=True)
            new = first[~np.isin(key[first], seen)]
            seen = np.concatenate([seen, key[new]])
            of = np.full(texts.num_rows, -1)
            of[ids[new]] = new
            use = of[row] >= 0
            owner, sign = signatures(row[use], shingle[use])
            short = (sign >> np.uint64(16)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key[of[owner]]), pa.array(short)], ["key", "signature"])

    return map_parts(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), run, "key long, signature long")


def shared_signatures(signed: DataFrame) -> DataFrame:
    """(signature, key) of the signatures that different sets share.

    Similar sets share most of their signatures. Those with the same sets say the same and are
    taken together under a new number, a checksum of the sets.
    """
    by_sign = W.partitionBy("signature")
    ends = {"low": F.min("key").over(by_sign), "high": F.max("key").over(by_sign)}
    sets = F.xxhash64("low", "high", F.expr("bit_xor(xxhash64(key))").over(by_sign), F.count("key").over(by_sign))
    return signed.withColumns(ends).filter("low <> high").select(sets.alias("signature"), "key").distinct()


def near_in_block(n: np.ndarray, root: np.ndarray, sketch: np.ndarray, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be similar and aren't linked yet, in parts; up to ``most`` for each row."""
    for a in range(0, len(n), 16):
        b = slice(a, a + 16)
        limit = most_different(n[b, None], n[None])
        near = (root[b, None] != root[None]) & (np.abs(n[b, None] - n[None]) <= limit)
        near &= np.arange(len(n))[b, None] > np.arange(len(n))[None]
        i, j = np.nonzero(near)
        step = max(1, PAIRS * 8 // sketch.shape[1])
        close = np.concatenate([
            np.bitwise_count(sketch[a + i[k:k + step]] ^ sketch[j[k:k + step]]).sum(1, dtype=np.int64) for k in range(0, len(i), step)
        ] or [np.zeros(0)]) <= limit[i, j]
        i, j = i[close], j[close]
        if most:
            keep = np.arange(len(i)) - np.searchsorted(i, i) < most
            i, j = i[keep], j[keep]
        if len(i):
            yield a + i, j


def candidates(members: DataFrame, classes: DataFrame, most: int | None) -> DataFrame:
    """Distinct pairs (a, b) of sets that share a signature, are not linked yet and whose sketches
    differ in few bits. Signatures with many sets are compared block by block in several tasks."""
    by_sign = W.partitionBy("signature")
    unlinked = members.withColumns({"low": F.min("root").over(by_sign), "high": F.max("root").over(by_sign)})

    def compare(group: pa.Table) -> Iterator[pa.RecordBatch]:
        first, n, root = (group[c].to_numpy() for c in ("first", "n_shingles", "root"))
        for i, j in near_in_block(n, root, folded(group["sketch"]), most):
            low, high = np.minimum(first[i], first[j]), np.maximum(first[i], first[j])
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])

    rows = unlinked.filter("low <> high").select("signature", "first", "root")
    sets = classes.select("first", "n_shingles", "sketch")
    return compare_in_blocks(rows, ["signature"], "first", compare, "a long, b long", payload=sets).distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Those of the pairs (a, b) of ids whose sets are similar, by comparing them in full."""
    pairs = stored(pairs, "candidate-pairs")
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-texts")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(asked, "id", "left_semi")

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        row, shingle = shingle_sets(part.column(1))
        cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(cuts), pa.array(shingle.view(np.int64)))
        return pa.RecordBatch.from_arrays([part.column(0), sets], ["id", "shingles"])

    sets = map_texts(texts, "id", "text", "id long, shingles array<long>", work).dropDuplicates(["id"])
    sets = stored(sets, "candidate-sets")
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    both = F.size(F.array_intersect("left", "right"))
    similar = OF * both >= SHARE * (F.size("left") + F.size("right") - both)
    return pairs.join(left, "a").join(right, "b").filter(similar).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (the size of its set) and ``component_id``,
    the smallest id reachable over links between texts with similar sets.

    Texts with equal sets are one class and are compared as one. A first pass over the shared
    signatures looks for a few links of every class; a second one compares all that the first
    left unlinked, so that large groups of near copies don't need all their pairs. Null, empty
    and blank texts have empty sets and are linked with nothing. Ids must be whole numbers; other
    columns are ignored.
    """
    # These need the most disk, so they come before anything else is stored.
    shared = stored(shared_signatures(set_signatures(docs, text_col)), "common-signatures")
    measured = stored(text_sets(docs, id_col, text_col), "shingle-sets")
    classes = stored(measured.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    ), "shingle-classes")
    members = stored(shared.join(classes.select("key", "first"), "key").select("signature", "first"), "shared-signatures")
    links = None
    for most in (FIRST_LINKS, None):
        if links is None:
            now = members.withColumn("root", F.col("first"))
        else:
            now = members.join(least_reachable(links).withColumnRenamed("node", "first"), "first", "left")
            now = now.withColumn("root", F.coalesce("root", "first"))
        found = stored(similar_pairs(candidates(now, classes, most), docs, text_col, id_col), "similar-pairs")
        links = found if links is None else links.unionByName(found)
    roots = least_reachable(links).withColumnRenamed("node", "first")
    answer = classes.select("key", "first").join(roots, "first", "left").select("key", F.coalesce("root", "first").alias("root"))
    return measured.join(answer, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near copies: that with the smallest id."""
    groups = near_duplicates(docs, id_col, text_col)
    dropped = stored(groups.filter(F.col("component_id") != F.col(id_col)).select(id_col), "near-duplicates")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_corpus(spark, tables_dir))
