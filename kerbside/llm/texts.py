"""Shared helpers: reading corpus tables and working on whole texts one Arrow batch at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.session import run_folder
from kerbside.tables import table_path

SLICE_BYTES = 4 << 20

# Lets Spark remove the shuffle files of a query as soon as it has ended.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unit(hashed: Column) -> Column:
    """A hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back. Unlike a checkpoint, a table has a
    known size, by which Spark decides whether to broadcast it in a join. The shuffle files behind
    it go once it is written, so a job with many steps needs disk for one of them at a time."""
    spark = rows.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.parquet(path)


def slices(batch: pa.RecordBatch, text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that memory in a task stays
    bounded however long the texts are. A text is never cut; one longer than ``size`` is a part
    of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def release_memory() -> None:
    """Gives free memory back to the machine. A Python worker lives on after its task, and would keep it
    from Spark's other processes."""
    pa.default_memory_pool().release_unused()
    # The C library of some systems has no such call, and needs none.
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Applies ``work`` to the (id, text) rows of ``docs``, part by part; other columns are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_parts(rows, lambda parts: map(work, parts), schema)


def map_parts(
    rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Applies ``work`` to all parts of a task's (id, text) rows in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(part for batch in batches for part in slices(batch))
        release_memory()

    return rows.mapInArrow(run, schema)


def change_rows(
    docs: DataFrame, text_col: str, work: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch], extra: str = ""
) -> DataFrame:
    """Applies ``work`` to whole rows of ``docs``, part by part, each part with its texts. ``extra``
    declares columns that ``work`` adds at the end."""
    place = docs.columns.index(text_col)
    schema = docs.schema if not extra else StructType([*docs.schema, *StructType.fromDDL(extra)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                yield work(part, part.column(place))
        release_memory()

    return docs.mapInArrow(run, schema)


class Words(NamedTuple):
    """The words of several texts in order: the text each is in, and its place in ``vocabulary``."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are maximal runs of anything but ASCII white space (space, tab to carriage return).
    ``lower`` folds A-Z only. Null and blank texts have no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    full = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(full, min_count=0).as_py():
        flat, row = flat.filter(full), row[full.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    return Words(row.astype(np.int64), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary)


def per_row(row: np.ndarray, values: np.ndarray | None, rows: int) -> np.ndarray:
    """Sum of ``values`` (or number of entries) for each text, as whole numbers."""
    return np.bincount(row, weights=values, minlength=rows).astype(np.int64)
