"""Packing of tokenized documents into training windows of several lengths.

Documents are routed to the shortest window length that holds them; what is longer than the
longest window fills windows of its own. Every length is packed longest document first, gaps are
filled with documents of the shorter lengths, and the last gap with a cut one, so that windows
are full. Each task packs its own documents and hands on what doesn't fill a window; these
remainders are packed together in a second step. Windows are then put into steps of equal
numbers of tokens, each with windows of one length.
"""

from __future__ import annotations

import itertools
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kerbside.llm.texts import map_parts, read_corpus, split_words
from kerbside.session import checkpointed

END = 2
SHORTEST = 256
# Documents wait until there is enough for so many windows of their length, to choose from.
CHOICE = 32
REMAINDERS = 256
MOST_WORDS = 1_000_000
AT_ONCE = 1024
CLOSING = ".,!?;:"


class WordTokens:
    """Token ids of whole texts, for a tokenizer that never joins over white space.

    Each distinct word is tokenized once and remembered. Closing marks after a letter or digit are
    remembered on their own. Elsewhere they belong to a longer run of signs, as in ``f(x);``, which
    is one unit for the tokenizer; so does a letter that turns into a letter and a sign when it is
    normalized. Only ASCII letters and digits are therefore parted from the marks.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([""], pa.large_string())
        self.ids, self.cuts = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each word are; those of new words are found first."""
        words = words.cast(pa.large_string())
        place = pc.index_in(words, value_set=self.known)
        if place.null_count:
            missing = words.filter(place.is_null())
            new = missing.unique()
            self.learn(new)
            place = pc.replace_with_mask(
                place, place.is_null(), pc.add(pc.index_in(missing, value_set=new), pa.scalar(len(self.known), pa.int32()))
            )
            self.known = pa.concat_arrays([self.known, new])
        return place.to_numpy(zero_copy_only=False)

    def learn(self, new: pa.Array) -> None:
        ids, counts = [self.ids], []
        for k in range(0, len(new), AT_ONCE):
            # Many words in one call, each still tokenized apart.
            words = new.slice(k, AT_ONCE).to_pylist()
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        self.ids = np.concatenate(ids)
        self.cuts = np.concatenate([self.cuts, self.cuts[-1] + np.cumsum(np.concatenate(counts))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``END``, and where each text begins and ends."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        words = split_words(texts)
        known = words.vocabulary
        known = pc.if_else(pc.string_is_ascii(known), pc.ascii_lower(known), known)
        apart = pc.match_substring_regex(known, f"[0-9A-Za-z][{CLOSING}]+$")
        cores = pc.if_else(apart, pc.utf8_rtrim(known, CLOSING), known)
        tails = np.zeros(len(known), np.int64)
        marks = pc.replace_substring_regex(known.filter(apart), f"^.*[^{CLOSING}]", "")
        tails[apart.to_numpy(zero_copy_only=False)] = self.places(marks)
        parts = np.stack([self.places(cores), tails], axis=1)[words.code].ravel()
        del known, cores, marks
        length = np.diff(self.cuts)[parts]
        at = np.cumsum(length)
        total = int(at[-1]) if len(at) else 0
        # One number for each token of the part, so these are kept short and added in place.
        place = np.repeat((self.cuts[parts] - at + length).astype(np.int32), length)
        place += np.arange(total, dtype=np.int32)
        flat = self.ids[place]
        ends = np.cumsum(np.bincount(words.row, length.reshape(-1, 2).sum(1), len(texts)).astype(np.int64))
        return np.insert(flat, ends, END), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


@lru_cache(1)
def word_tokens(tokenizer: str) -> WordTokens:
    return WordTokens(tokenizer)


class Piece(NamedTuple):
    doc: int
    doc_tokens: int
    start: int
    ids: np.ndarray


#: A piece with the length of its window, the number of the window among those, and its offset there.
Placed = tuple[Piece, int, int, int]


class Packer:
    """Fills windows from pieces of documents. What waits is bounded by the window lengths."""

    def __init__(self, window: int):
        self.lengths = [window >> k for k in range(window.bit_length()) if window >> k >= min(SHORTEST, window)]
        self.waiting: dict[int, list[tuple[int, int, Piece]]] = {size: [] for size in self.lengths}
        self.tokens = dict.fromkeys(self.lengths, 0)
        self.windows = dict.fromkeys(self.lengths, 0)
        self.pieces = 0

    def wait(self, piece: Piece) -> int:
        n = len(piece.ids)
        size = min(s for s in self.lengths if s >= n)
        self.pieces += 1
        insort(self.waiting[size], (n, self.pieces, piece))
        self.tokens[size] += n
        return size

    def take(self, size: int, place: int) -> Piece:
        length, _, piece = self.waiting[size].pop(place)
        self.tokens[size] -= length
        return piece

    def add(self, piece: Piece) -> Iterator[Placed]:
        window = self.lengths[0]
        while len(piece.ids) >= window:
            head, piece = cut(piece, window)
            yield head, window, self.windows[window], 0
            self.windows[window] += 1
        if len(piece.ids):
            size = self.wait(piece._replace(ids=piece.ids.copy()))
            while self.tokens[size] >= CHOICE * size:
                yield from self.fill(size)

    def fill(self, window: int) -> Iterator[Placed]:
        """One full window. At least so many tokens must wait in pieces no longer than it."""
        offset, shorter = 0, [s for s in self.lengths if s <= window]
        while room := window - offset:
            fitting = ((s, bisect_right(self.waiting[s], (room, self.pieces + 1)) - 1) for s in shorter)
            size, place = next(((s, k) for s, k in fitting if k >= 0), (0, 0))
            if size:
                piece = self.take(size, place)
            else:
                piece, left = cut(self.take(next(s for s in reversed(shorter) if self.waiting[s]), 0), room)
                self.wait(left)
            yield piece, window, self.windows[window], offset
            offset += len(piece.ids)
        self.windows[window] += 1

    def finish(self, shortest: int) -> Iterator[Placed]:
        """Full windows from what waits, the longest first, none shorter than ``shortest``."""
        for size in self.lengths:
            while size >= shortest and sum(n for s, n in self.tokens.items() if s <= size) >= size:
                yield from self.fill(size)

    def rest(self) -> list[Piece]:
        return [piece for size in self.lengths for _, _, piece in self.waiting[size]]


def cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    return piece._replace(ids=piece.ids[:n]), piece._replace(start=piece.start + n, ids=piece.ids[n:])


def piece_rows(placed: Iterable[Placed], rest: Iterable[Piece], task: int, schema: pa.Schema) -> pa.RecordBatch:
    """Rows for placed pieces, and for those that still need a window, with their ids."""
    rows = [
        (p.doc, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, task, size, number, offset, None)
        for p, size, number, offset in placed
    ]
    rows += [(p.doc, p.start, len(p.ids), None, p.doc_tokens, task, None, None, None, p.ids.astype("<u4").tobytes()) for p in rest]
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 4096, step_windows: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all documents and their places in windows of ``window`` tokens or half,
    a quarter, ... of it, ``SHORTEST`` at least.

    ``tokenizer`` is the path of a tokenizer file that never joins tokens over white space. A
    document is its ids followed by ``END``; null and empty texts are that id alone. Returns per
    piece: id, ``start`` and ``length`` in its document, ``ids_crc32`` of the ids as little-endian
    32-bit numbers, ``doc_tokens``, ``sequence_id`` (windows from 0 on), ``offset`` there,
    ``context`` (the length of the window) and ``step``. The windows of one ``context`` and
    ``step`` hold ``step_windows * window`` tokens. All windows are full but the last of every
    ``REMAINDERS`` tasks. ``window`` must be a power of two. Repeated rows are packed like any
    others; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType
    ddl = (
        f"id {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, task int, context int, "
        "number long, offset long, ids binary"
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(window), TaskContext.get().partitionId()
        for part in parts:
            ids, cuts = word_tokens(shared.value).encode(part.column(1))
            docs = zip(part.column(0).to_pylist(), itertools.pairwise(cuts.tolist()), strict=True)
            placed = (x for doc, (a, b) in docs for x in packer.add(Piece(doc, b - a, 0, ids[a:b])))
            yield piece_rows(placed, [], task, schema)
        yield piece_rows(packer.finish(window), [], task, schema)
        yield piece_rows([], packer.rest(), task, schema)
        # The worker lives on, and other tasks need the memory of the words.
        word_tokens(shared.value).forget()

    def pack_rest(group: pa.Table) -> pa.Table:
        packer, placed, task = Packer(window), [], -1 - group["task"][0].as_py() // REMAINDERS
        for doc, start, tokens, ids in zip(*(group[c].to_pylist() for c in ("id", "start", "doc_tokens", "ids")), strict=True):
            placed += packer.add(Piece(doc, tokens, start, np.frombuffer(ids, "<u4")))
        placed += packer.finish(SHORTEST)
        # What is left is shorter than the longest window, and goes into the shortest that holds it.
        left = sum(len(piece.ids) for piece in packer.rest())
        last, offset = min(size for size in packer.lengths if size >= left), 0
        for piece in packer.rest():
            placed.append((piece, last, packer.windows[last], offset))
            offset += len(piece.ids)
        return pa.Table.from_batches([piece_rows(placed, [], task, schema)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = checkpointed(map_parts(rows, pack, ddl))
    group = F.floor(F.col("task") / REMAINDERS)
    rest = first.filter("context is null").groupBy(group).applyInArrow(pack_rest, ddl)
    pieces = checkpointed(first.filter("context is not null").unionByName(rest).drop("ids"))
    return number_windows(pieces, window * step_windows).withColumnRenamed("id", id_col)


def number_windows(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """Numbers the windows over all tasks, from a table with one row per task and window length."""
    counts = pieces.filter("offset = 0").groupBy("context", "task").agg(F.count("id").alias("n"))
    order = [F.desc("context"), F.col("task")]
    counts = counts.select(
        "context", "task", (F.sum("n").over(W.orderBy(*order)) - F.col("n")).alias("before"),
        (F.sum("n").over(W.partitionBy("context").orderBy("task")) - F.col("n")).alias("alike"),
    )
    return pieces.join(counts, ["context", "task"]).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("number")).alias("sequence_id"), "offset",
        "context", F.floor((F.col("alike") + F.col("number")) * F.col("context") / step_tokens).alias("step"),
    )


def word_tokenizer() -> str:
    """The file of lower-case word tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read_corpus(spark, tables_dir), word_tokenizer())
