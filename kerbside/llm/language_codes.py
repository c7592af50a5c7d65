"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a linear classifier over hashed letter
n-grams decides between the languages that have it set and those that have not. A text is
given the language whose codeword costs least against the answers, each answer weighted by how
well that classifier knows that language; single wrong bits are outvoted. A close second
language marks the text as ambiguous.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.texts import map_texts, read_corpus

UNKNOWN = "und"
BUCKETS = 1 << 14
SLICE = 1 << 20


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all runs of one to three letters, case folded; anything else is a gap."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = (code >= 97) & (code <= 122) | (code >= 170) & (code != 215) & (code != 247)
    code = np.where(letter, code, 32).astype(np.uint64)
    code = code[(code != 32) | (np.roll(code, 1) != 32)] if len(code) else code
    grams, out = code, []
    for size in (1, 2, 3):
        if len(code) >= size:
            grams = code if size == 1 else grams[:-1] * np.uint64(1_000_003) + code[size - 1:]
            out.append((grams * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) * np.uint64(0xBF58476D1CE4E5B9))
    return (np.concatenate(out) >> np.uint64(50)).astype(np.int64) if out else np.zeros(0, np.int64)


def ngram_counts(text: str) -> np.ndarray:
    parts = (text[a:a + SLICE] for a in range(0, len(text), SLICE))
    return sum((np.bincount(ngram_buckets(p), minlength=BUCKETS) for p in parts), np.zeros(BUCKETS, np.int64))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for every language.

    Up to five languages use every way to split them in two; more use ten times log2 of their
    number random splits, the best of a hundred draws by least distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if languages <= 5:
        halves = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(halves, np.int8).T
    rng = np.random.default_rng(seed)
    draws = [rng.choice([-1, 1], (languages, int(10 * np.log2(languages)))) for _ in range(100)]
    distance = lambda code: min(np.sum(a != b) for a, b in itertools.combinations(code, 2))
    return max(draws, key=distance).astype(np.int8)


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def count_ngrams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each n-gram bucket occurs in the texts of each language.

    Every task adds up its own texts, so what is shuffled depends on the number of tasks and
    languages, not on the texts.
    """

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text.as_py())
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"]
            )

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    return rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learns from every row with a text and a language. Only the counts of n-gram buckets per
    language reach Spark's driver, a table of fixed size for each language."""
    counts = count_ngrams(docs, text_col, lang_col).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).astype(int), counts["bucket"].astype(int)] = counts["n"]
    share = (table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    weights = np.zeros((BUCKETS, code.shape[1]), np.float32)
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        side = code[:, bit] > 0
        weights[:, bit] = np.log(share[side].mean(0)) - np.log(share[~side].mean(0))
    # How clearly each classifier answers, on average, for the n-grams of each language.
    trust = np.maximum(code * (share @ weights), 1e-6) if len(languages) else np.ones(code.shape)
    return Model(languages, code, weights, trust / trust.sum(1, keepdims=True))


def decode(model: Model, text: str) -> tuple[str, float, bool]:
    """Language, score from 0 to 1 and whether a second language comes close."""
    total = ngram_counts(text).astype(np.float32) @ model.weights
    # Neighbouring n-grams repeat each other's evidence: a third of the sum is taken as log odds.
    loss = (model.trust * np.logaddexp(0, -model.code * total / 3)).sum(1)
    likely = np.exp(loss.min() - loss)
    likely /= likely.sum()
    best = int(loss.argmin())
    return model.languages[best], float(likely[best]), bool(likely[best] < 0.8)


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` and ``ambiguous``.

    The prediction depends on the text alone. Texts that are null or hold no letter, and all
    texts if the model knows no language, get ``und`` with score 0. Equal texts get equal
    answers; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        found = []
        for text in part.column(1):
            text = text.as_py() or ""
            known = model.languages and any(map(str.isalpha, text))
            found.append(decode(model, text) if known else (UNKNOWN, 0.0, False))
        lang, score, ambiguous = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
            ["id", "lang_pred", "score", "ambiguous"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, ambiguous boolean"
    return map_texts(docs, id_col, text_col, schema, work).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of all documents, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_corpus(spark, tables_dir)
    model = fit(docs.filter(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
