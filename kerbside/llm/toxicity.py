"""Toxicity of whole texts by a string-kernel support vector machine.

Two words are alike if they share subsequences of four letters; up to two letters in between may
be skipped, each at a price. Insults with gaps or inserted letters so stay close to the plain
ones. The machine is trained on the words of labelled sentences. Its kernel is approximated from
a few landmark words (Nyström), so that what it has learned fits into one table of subsequence
weights, and scoring a word means adding up its entries. A text is as toxic as its worst word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.texts import Words, map_texts, read_corpus, split_words, stored

LETTERS, SKIPPED, PRICE = 4, 2, 0.5
TABLE_BITS = 20
# Texts of each label, words and landmarks that the machine is trained with at most.
MOST_TEXTS, MOST_WORDS, LANDMARKS = 8000, 100_000, 384
SENTENCE = 24
LONGEST = 64
# How strongly the machine's weights are held small, and how chances follow from values before data tell.
FIRM = 1e-4
SLOPE, MIDDLE = 10.0, 0.5

STARTS = [(0, 1 + a, 2 + a + b, 3 + a + b + c) for a in range(SKIPPED + 1) for b in range(SKIPPED + 1 - a) for c in range(SKIPPED + 1 - a - b)]
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
SIGNS = r"[!-/:-@\[-`{-~]+"


class Letters(NamedTuple):
    """The letters of several words in a row: where each word begins, its length, and the letters' codes."""

    first: np.ndarray
    length: np.ndarray
    codes: np.ndarray


def letters(words: pa.Array) -> Letters:
    """Every word is preceded by a mark, so that its beginning counts as a letter."""
    marked = pc.binary_join_element_wise(" ", words, "")
    codes = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = (codes ^ (codes >> np.uint32(7))) * np.uint32(0x2C1B3C6D)
    return Letters(np.cumsum(length) - length, length, codes ^ (codes >> np.uint32(15)))


def subsequences(text: Letters):
    """For every way to skip letters: the table entry of the subsequence that begins at each letter,
    whether it ends within the word, and its weight."""
    codes = np.concatenate([text.codes, np.zeros(LETTERS + SKIPPED - 1, np.uint32)])
    left = np.repeat(text.first + text.length, text.length) - np.arange(len(text.codes))
    products = [codes * factor for factor in FACTORS]
    for starts in STARTS:
        entry = sum(p[at:at + len(left)] for p, at in zip(products, starts, strict=True)) >> np.uint32(32 - TABLE_BITS)
        yield entry, left > starts[-1], PRICE ** (starts[-1] - LETTERS + 1)


def norms(length: np.ndarray) -> np.ndarray:
    total = sum(PRICE ** (2 * (s[-1] - LETTERS + 1)) * np.maximum(length - s[-1], 0) for s in STARTS)
    return np.sqrt(np.maximum(total, 1))


def word_values(words: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum of the table entries of every word's subsequences."""
    if not len(words):
        return np.zeros(0)
    text = letters(words)
    each = np.zeros(len(text.codes))
    for entry, inside, weight in subsequences(text):
        each += weight * table[entry] * inside
    return np.add.reduceat(each, text.first) / norms(text.length)


def plain_words(words: Words) -> Words:
    """The words in lower case and without ASCII signs. Letters that stand alone, three or
    more in a row, are read as one word."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), SIGNS, "")
    single = (pc.utf8_length(plain).to_numpy(zero_copy_only=False) == 1)[words.code]
    change = np.flatnonzero(np.diff(single, prepend=False, append=False) | np.append(np.diff(words.row, prepend=-1) != 0, True))
    runs = [(a, b) for a, b in zip(change[:-1], change[1:], strict=True) if single[a] and b - a > 2] if single.any() else []
    coded = plain.dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.code]
    spelled = ["".join(plain.take(pa.array(words.code[a:b])).to_pylist()) for a, b in runs]
    for k, (a, b) in enumerate(runs):
        code[a:b] = len(coded.dictionary) + k
    return Words(words.row, code, pa.concat_arrays([coded.dictionary, pa.array(spelled, plain.type)]))


def sentence_words(texts: pa.Array, toxic: np.ndarray) -> pa.RecordBatch:
    """Every word with the toxic and the other sentences that hold it. A sentence has the label of its
    text; it ends with a full stop, exclamation or question mark, or after ``SENTENCE`` words."""
    raw = split_words(texts)
    words = plain_words(raw)
    ends = pc.match_substring_regex(raw.vocabulary, r"[.!?]\W*$").to_numpy(zero_copy_only=False)[raw.code]
    new = np.diff(words.row, prepend=-1) != 0
    new[1:] |= ends[:-1]
    at = np.flatnonzero(new)
    new[(np.arange(len(new)) - np.repeat(at, np.diff(at, append=len(new)))) % SENTENCE == 0] = True
    size = max(len(words.vocabulary), 1)
    pairs, first = np.unique(np.cumsum(new) * size + words.code, return_index=True)
    label = toxic[words.row[first]]
    bad, good = (np.bincount(pairs % size, weights=label == k, minlength=size).astype(np.int64) for k in (1, 0))
    held = np.flatnonzero(bad + good)
    return pa.RecordBatch.from_arrays(
        [words.vocabulary.take(pa.array(held)).cast(pa.string()), pa.array(bad[held]), pa.array(good[held])], ["word", "bad", "good"]
    )


def kernel(words: pa.Array, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Likeness of every word to those numbered ``marks``; also the table entries of the landmarks and
    their weights there."""
    text = letters(words)
    row = np.repeat(np.arange(len(words), dtype=np.int32), text.length)
    scale = norms(text.length).astype(np.float32)
    rows, entries, weights = (np.concatenate(c) for c in zip(*(
        (row[inside], entry[inside], np.float32(weight) / scale[row[inside]]) for entry, inside, weight in subsequences(text)
    ), strict=True))
    place = np.full(len(words), -1)
    place[marks] = np.arange(len(marks))
    own = place[rows] >= 0
    used, column = np.unique(entries[own], return_inverse=True)
    landmarks = np.zeros((len(marks), len(used)), np.float32)
    np.add.at(landmarks, (place[rows[own]], column), weights[own])
    column = np.full(1 << TABLE_BITS, -1, np.int32)
    column[used] = np.arange(len(used))
    column = column[entries]
    known = column >= 0
    rows, column, weights = rows[known], column[known], weights[known]
    order = np.argsort(rows, kind="stable")
    rows, column, weights = rows[order], column[order], weights[order]
    likeness = np.zeros((len(words), len(marks)), np.float32)
    for a in range(0, len(words), 2048):
        part = slice(*np.searchsorted(rows, [a, a + 2048]))
        dense = np.zeros((min(2048, len(words) - a), len(used)), np.float32)
        np.add.at(dense, (rows[part] - a, column[part]), weights[part])
        likeness[a:a + 2048] = dense @ landmarks.T
    return likeness, used, landmarks


def trained(words: pa.Array, bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Table of subsequence weights, from words and the toxic and other sentences that hold them.

    Landmarks are the words that stand out most in toxic and in other sentences. Every word is an
    example of both labels, as often as sentences of each hold it, and both labels weigh the same.
    """
    table = np.zeros(1 << TABLE_BITS, np.float32)
    if not bad.sum() or not good.sum():
        return table
    share = bad.sum() / (bad + good).sum()
    stand_out = (bad - (bad + good) * share) / np.sqrt((bad + good) * share * (1 - share) + 1)
    order = np.argsort(-stand_out, kind="stable")
    marks = np.unique(np.concatenate([order[:LANDMARKS // 2], order[-(LANDMARKS // 2):]]))
    likeness, used, landmarks = kernel(words, marks)
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    half = (vectors / np.sqrt(np.maximum(values, 1e-2))) @ vectors.T
    # In parts, since the driver holds these rows: one copy of them is enough.
    parts = [slice(a, a + 4096) for a in range(0, len(words), 4096)]
    rows = np.ones((len(words), len(marks) + 1), np.float32)
    for part in parts:
        rows[part, :-1] = likeness[part] @ half
    del likeness
    bad, good = 0.5 * bad / bad.sum(), 0.5 * good / good.sum()
    found = np.zeros(rows.shape[1])
    for _ in range(30):
        margin = rows @ found
        on_bad, on_good = bad * (margin < 1), good * (margin > -1)
        slope = FIRM * found + rows.T @ (on_bad * (margin - 1) + on_good * (margin + 1))
        weight = (on_bad + on_good).astype(np.float32)[:, None]
        bend = sum((rows[part] * weight[part]).T @ rows[part] for part in parts) + FIRM * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found -= step
        if np.abs(step).max() < 1e-3:
            break
    table[used] = (half @ found[:-1]) @ landmarks
    return table


def worst_words(docs: DataFrame, id_col: str, text_col: str, table: np.ndarray) -> DataFrame:
    """(id, worst) for every row: the value of its worst word, and 0 if none is above that."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        words = plain_words(split_words(part.column(1)))
        worst = np.zeros(part.num_rows)
        np.maximum.at(worst, words.row, word_values(words.vocabulary, shared.value)[words.code])
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(worst)], ["id", "worst"])

    return map_texts(docs, id_col, text_col, f"id {docs.schema[id_col].dataType.simpleString()}, worst double", work)


def chance_of(worst: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """(a, b) such that 1 / (1 + exp(-(a * worst + b))) is the chance that a text is toxic, where
    ``share`` of all texts are. With few examples, a and b stay close to what they are without any."""
    start = np.array([SLOPE, -SLOPE * MIDDLE])
    found, rows = start.copy(), np.stack([worst, np.ones(len(worst))], axis=1)
    bad = toxic.sum()
    if not 0 < bad < len(toxic):
        return tuple(start)
    weight = np.where(toxic == 1, share / bad, (1 - share) / (len(toxic) - bad)) * len(toxic)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ found))
        slope = rows.T @ (weight * (chance - toxic)) + 0.1 * (found - start)
        step = np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
        found -= step / max(1, np.abs(step).max() / 5)
    return tuple(found)


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", seed: int = 5
) -> DataFrame:
    """(id, ``score``, ``predicted``) for every row of ``docs``: the chance that its text is toxic, and
    1 where that is 0.3 or more.

    ``labels`` gives 1 (toxic) or 0 for some ids. Up to ``MOST_TEXTS`` texts of each label are drawn by
    the hash of their ids; three quarters train the machine, the others tell chances from values.
    Of the words in them, the ``MOST_WORDS`` most frequent ones of up to ``LONGEST`` letters are learned.
    Null, empty and blank texts get the lowest score. Rows with a null label are left out, and an id
    with both labels counts as toxic. Without labels of both kinds all texts have one score. Ids of
    both tables must be of one type; other columns are not read.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("long").alias("toxic"))
    order = F.xxhash64(F.lit(seed), "id")
    drawn = [known.filter(F.col("toxic") == k).orderBy(order, "id").limit(MOST_TEXTS) for k in (0, 1)]
    sample = stored(drawn[0].unionByName(drawn[1]).withColumn("tried", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(4)) == 0), "labelled-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learned = texts.join(F.broadcast(sample.filter("not tried")), "id")
    words = (
        map_texts(learned, "toxic", "text", "word string, bad long, good long", lambda part: sentence_words(part.column(1), part.column(0).to_numpy()))
        .filter(F.char_length("word") <= LONGEST).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .orderBy(F.desc(F.col("bad") + F.col("good")), F.xxhash64(F.lit(seed), "word"), "word").limit(MOST_WORDS).toArrow()
    )
    table = trained(words["word"].combine_chunks(), words["bad"].to_numpy(), words["good"].to_numpy())
    values = stored(worst_words(docs, id_col, text_col, table), "toxicity")
    tried = values.join(F.broadcast(sample.filter("tried")), "id").select("worst", "toxic").toArrow()
    total, bad = known.agg(F.count("id"), F.sum("toxic")).first()
    a, b = chance_of(tried["worst"].to_numpy(), tried["toxic"].to_numpy(), (bad or 0) / max(total, 1))
    score = 1 / (1 + F.exp(-(F.col("worst") * a + b)))
    return values.select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labelled ones; ``held_out``
    marks the ids whose labels are never used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus(spark, tables_dir, "labels").filter(~held_out)
    found = toxicity(read_corpus(spark, tables_dir), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
