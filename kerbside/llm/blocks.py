"""Comparing the rows of a group with each other in pieces of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = 2048


def compare_in_blocks(
    rows: DataFrame, keys: list[str], order: str, compare: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str,
    block: int = BLOCK, payload: DataFrame | None = None,
) -> DataFrame:
    """Results of ``compare`` on pieces of every group, such that any two rows of a group meet.

    Groups of up to ``block`` rows are one piece. Larger ones are dealt into blocks by the hash
    of ``order``, and every two blocks make a piece with the columns ``x`` and ``y``, so that the
    pieces of a large group spread over many tasks. ``keys`` must be whole numbers; two rows of
    one block meet in several pieces, those with ``x`` = ``y`` counting once. ``payload`` holds
    more columns for each value of ``order``; they are joined late, to be moved only once.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(W.partitionBy(*keys)) / block).cast("int")
    own = F.when(F.col("blocks") == 1, F.lit(0)).otherwise(F.pmod(F.xxhash64(order), "blocks").cast("int"))
    dealt = rows.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pieces = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}).drop("blocks", "other")
    if payload is not None:
        pieces = pieces.join(payload, order)
    by = [*keys, "x", "y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return itertools.chain.from_iterable(map(compare, sorted_groups(batches, by)))

    return pieces.repartition(*by).sortWithinPartitions(*by, order).mapInArrow(run, schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of rows with equal keys, from batches in the order of these keys."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        change = np.zeros(table.num_rows, bool)
        for key in keys:
            change[1:] |= np.diff(table[key].to_numpy()) != 0
        cuts = [0, *np.flatnonzero(change)]
        for a, b in itertools.pairwise(cuts):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)
