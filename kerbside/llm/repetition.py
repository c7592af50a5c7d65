"""Quality rules for single texts, with repetition measured on a suffix array of the words.

The suffix array sorts every position of a text by the words that follow it, so a passage that
occurs more than once shows up as neighbours with a long common prefix. Each interval of such
neighbours is one maximal repeated passage; the union of all their occurrences tells how much
of a text is repeated, and the longest prefix how long the worst repeat is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.texts import change_rows, map_texts, per_row, read_corpus, split_words

SYMBOLS = r"[#*$%&|<>]"
WORD = r"[^ \t-\r]"


def suffix_ranks(row: np.ndarray, code: np.ndarray) -> list[np.ndarray]:
    """Ranks of every position by its next 1, 2, 4, ... words, the last being the full suffix order.

    Positions of different texts never share a rank, and neither do two runs of words of which
    one passes the end of its text. Each step sorts only the positions that are not yet unique.
    """
    n = len(code)
    key = row * (int(code.max()) + 1) + code
    order = np.argsort(key)
    fresh = np.diff(key[order], prepend=-1) != 0
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    end = np.searchsorted(row, row, side="right")
    levels, half = [rank], 1
    shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(shared):
        first = rank[shared].astype(np.int64)
        after = shared + half
        second = np.where(after < end[shared], rank[np.minimum(after, n - 1)], -1)
        key = first * (n + 1) + second + 1
        order = np.argsort(key)
        first, key, at = first[order], key[order], shared[order]
        fresh, opens = np.diff(key, prepend=-1) != 0, np.diff(first, prepend=-1) != 0
        place = np.arange(len(at))
        group = np.maximum.accumulate(np.where(opens, place, 0))
        new = first + np.maximum.accumulate(np.where(fresh, place, 0)) - group
        rank = rank.copy()
        rank[at] = new
        levels.append(rank)
        last = np.ones(len(at), bool)
        last[:-1] = fresh[1:]
        shared = at[~(fresh & last)]
        half *= 2
    return levels


def repeat_lengths(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For every word, how many words from it on occur again elsewhere in the same text."""
    n = len(code)
    if n == 0:
        return np.zeros(0, np.int64)
    levels = suffix_ranks(row, code)
    order = np.empty(n, np.int64)
    order[levels[-1]] = np.arange(n)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = (x < n) & (y < n)
        equal = np.zeros(n - 1, bool)
        equal[inside] = levels[k][x[inside]] == levels[k][y[inside]]
        common[equal] += 1 << k
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words."""
    n = len(length)
    at = np.flatnonzero(length >= least)
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + length[at], -1)
    return np.cumsum(steps[:n]) > 0


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of the same text."""
    lists = pc.split_pattern(texts, "\n")
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = pc.list_flatten(lists).dictionary_encode()
    code = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    worded = pc.match_substring_regex(lines.dictionary, WORD).to_numpy(zero_copy_only=False)
    if not len(code):
        return np.zeros(len(texts), np.int64)
    row, code = row[worded[code]], code[worded[code]]
    distinct = np.unique(row * len(lines) + code) // max(1, len(lines))
    return per_row(row, None, len(texts)) - per_row(distinct, None, len(texts))


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


def measure_texts(texts: pa.Array, passage: int) -> dict[str, np.ndarray]:
    n, words = len(texts), split_words(texts)
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    length = repeat_lengths(words.row, words.code)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, words.row, length)
    symbols = pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False)
    return {
        "n_words": per_row(words.row, None, n),
        "word_chars": per_row(words.row, chars[words.code] if len(words.code) else None, n),
        "n_symbols": symbols.astype(np.int64),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": per_row(words.row, covered(length, 3), n),
        "n_covered_words": per_row(words.row, covered(length, passage), n),
        "longest_repeat": longest,
    }


class Limits(NamedTuple):
    """When a text is good enough.

    It fails the base rules with fewer than ``least_words`` words, or with more than half of its
    words in three-word windows found at least twice. Otherwise it is kept if repeated passages
    of ``passage`` words or more cover at most ``most_covered`` of its words and none is longer
    than ``longest_repeat`` words.
    """

    least_words: int = 50
    passage: int = 10
    most_covered: float = 0.3
    longest_repeat: int = 100

    def fails_base(self, m: dict[str, np.ndarray]) -> np.ndarray:
        return (m["n_words"] < self.least_words) | (100 * m["n_repeat_words"] > 50 * m["n_words"])

    def keeps(self, m: dict[str, np.ndarray]) -> np.ndarray:
        few = (m["n_covered_words"] <= self.most_covered * m["n_words"]) & (m["longest_repeat"] <= self.longest_repeat)
        return ~self.fails_base(m) & few


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``docs``: id, its measures, ``base_failed`` and the verdict ``kept``.

    ``n_repeat_words`` counts words in three-word windows found at least twice in the text,
    ``n_covered_words`` those in long repeated passages, and ``longest_repeat`` the words of the
    longest one. Null, empty and blank texts measure zero and fail; equal rows are judged alike;
    columns other than the two named are ignored.
    """

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        m = measure_texts(part.column(1), limits.passage)
        verdict = {"base_failed": limits.fails_base(m), "kept": limits.keeps(m)}
        return pa.RecordBatch.from_pydict({"id": part.column(0), **m, **verdict})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {MEASURES}, base_failed boolean, kept boolean"
    return map_texts(docs, id_col, text_col, schema, judge).withColumnRenamed("id", id_col)


def keep_good_texts(docs: DataFrame, text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns. Each task filters
    its own rows; nothing is shuffled."""

    def keep(part: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        return part.filter(pa.array(limits.keeps(measure_texts(texts, limits.passage))))

    return change_rows(docs, text_col, keep)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_quality(read_corpus(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat",
    )
