"""Drawing a training mix whose tokens follow target shares of sources, languages and topics.

Iterative proportional fitting scales the token weights of all combinations to the targets of
one dimension after the other until all hold. Each document is then drawn with a probability in
proportion to the weight of its combination. Topics come from the words of a text: the signs of
its projections on fixed random directions, which texts of like vocabulary share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbside.llm.texts import map_parts, per_row, read_corpus, release_memory, slices, split_words, unit
from kerbside.session import checkpointed

TOPIC_BITS = 3
MARGINS = ("source", "lang", "topic")
CHANCES = pa.schema({"source": pa.string(), "lang": pa.string(), "topic": pa.int64(), "chance": pa.float64(), "weight": pa.float64()})


def topic_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and topic of every text. Each distinct word of five characters or more votes once for
    each bit of the topic, so that short function words don't decide it."""
    n, words = len(texts), split_words(texts, lower=True)
    bits = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object))
    long = np.array([len(w) >= 5 for w in words.vocabulary.to_pylist()], bool)
    pairs = np.unique(words.row * max(1, len(bits)) + words.code)
    row, code = np.divmod(pairs, max(1, len(bits)))
    row, code = row[long[code]], code[long[code]]
    topic = np.zeros(n, np.int64)
    for k in range(TOPIC_BITS):
        votes = (bits[code] >> np.uint64(k) & np.uint64(1)).astype(np.int64) * 2 - 1
        topic |= (per_row(row, votes, n) > 0) * (1 << k)
    return per_row(words.row, None, n), topic


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping], rounds: int = 200, within: float = 1e-6) -> np.ndarray:
    """Weights of the cells for which the weighted tokens meet the target shares of every margin.

    ``cells`` has a column for each margin and ``tokens``. Target shares are taken in proportion
    among the values that occur; a value without a target gets none. Targets that contradict
    each other end, after ``rounds`` rounds, at those of the last margin.
    """
    weight, total = np.ones(len(cells)), cells["tokens"].sum()
    if not total:
        return weight
    steps = []
    for margin, shares in targets.items():
        code, values = pd.factorize(cells[margin])
        wanted = np.array([shares.get(v, 0.0) for v in values], float)
        held = np.bincount(code, cells["tokens"], len(values)) > 0
        steps.append((code, np.where(held, wanted, 0) / max(wanted[held].sum(), 1e-300)))
    for _ in range(rounds):
        off = 0.0
        for code, wanted in steps:
            now = np.bincount(code, weight * cells["tokens"], len(wanted)) / total
            off = max(off, np.abs(now - wanted).max())
            weight = weight * np.divide(wanted, now, out=np.zeros(len(wanted)), where=now > 0)[code]
        if off < within:
            break
    return weight


def even_out(cells: pd.DataFrame, power: float = 0.5) -> dict[str, dict]:
    """Targets between the shares as they are (power 1) and equal shares (power 0)."""
    shares = {m: cells.groupby(m)["tokens"].sum().astype(float) ** power for m in MARGINS}
    return {m: (s / s.sum()).to_dict() for m, s in shares.items()}


def draw_chances(tokens: np.ndarray, weight: np.ndarray, share: float) -> np.ndarray:
    """Chances in proportion to ``weight``, one at most, that draw ``share`` of all tokens, or all
    tokens with a weight if those are fewer."""
    wanted, sure = share * tokens.sum(), np.zeros(len(weight), bool)
    while True:
        rest = (weight * tokens)[~sure].sum()
        scale = (wanted - tokens[sure].sum()) / rest if rest > 0 else 0.0
        more = ~sure & (weight * scale >= 1)
        if not more.any():
            return np.where(sure, 1.0, weight * scale)
        sure |= more


@F.arrow_udf(LongType())
def topic_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The topic of every text. Only the texts go to Python; Spark keeps the other columns of a row."""
    for batch in texts:
        parts = slices(pa.RecordBatch.from_arrays([batch], ["text"]), 0)
        yield pa.array(np.concatenate([topic_numbers(part.column(0))[1] for part in parts] or [np.zeros(0, np.int64)]))
    release_memory()


def margin(name: str) -> Column:
    """A source or language as text, null as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def described(docs: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    """Id, source, language, topic and number of words of every row."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), margin(source_col).alias("source"), margin(lang_col).alias("lang")
    )

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        tokens, topic = topic_numbers(part.column(1))
        columns = [part.column(0), part.column(2), part.column(3), pa.array(topic), pa.array(tokens)]
        return pa.RecordBatch.from_arrays(columns, ["id", *MARGINS, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, source string, lang string, topic long, n_tokens long"
    return map_parts(rows, lambda parts: map(describe, parts), schema)


def planned_chances(rows: DataFrame, share: float, targets: Mapping[str, Mapping] | None) -> DataFrame:
    """Chance and weight of every combination of source, language and topic in ``rows``. Only the token
    sums of the combinations reach Spark's driver."""
    cells = rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).toPandas()
    weight, tokens = rake(cells, targets or even_out(cells)), cells["tokens"].to_numpy()
    chance = draw_chances(tokens, weight, share)
    scale = share * tokens.sum() / max((weight * tokens).sum(), 1e-300)
    cells["chance"], cells["weight"] = chance, np.divide(weight * scale, chance, out=np.zeros(len(cells)), where=chance > 0)
    # As an Arrow table its size is known to Spark, which then sends it to the rows instead of moving those.
    return rows.sparkSession.createDataFrame(pa.Table.from_pandas(cells.drop(columns="tokens"), CHANCES, preserve_index=False))


def mix_documents(
    docs: DataFrame, share: float = 0.7, targets: Mapping[str, Mapping] | None = None, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs``: id, source, lang, ``topic``, ``n_tokens``, ``chance``,
    ``weight`` and ``drawn``.

    ``targets`` gives shares of tokens (words) for the values of ``source``, ``lang`` and
    ``topic``; by default they lie between the shares as they are and equal ones. About ``share``
    of all tokens is drawn. Drawn documents count with ``weight``, which is above 1 where a
    combination has too few tokens for its target, so that the weighted tokens meet the targets.
    The draw depends on id and ``seed`` alone. Null sources and languages count as the empty
    string; texts without words are drawn with the chance of their combination. Other columns of
    ``docs`` are not read; an empty table gives no rows.
    """
    rows = checkpointed(described(docs, id_col, text_col, source_col, lang_col))
    return rows.join(planned_chances(rows, share, targets), list(MARGINS)).select(
        F.col("id").alias(id_col), *MARGINS, "n_tokens", "chance", "weight",
        (unit(F.xxhash64(F.lit(seed), "id")) < F.col("chance")).alias("drawn"),
    )


def draw_documents(
    docs: DataFrame, share: float = 0.7, targets: Mapping[str, Mapping] | None = None, seed: int = 11, repeat: bool = False,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
) -> DataFrame:
    """The rows of ``docs`` drawn by ``mix_documents``, with all their columns.

    Each is returned once, so a combination with too few tokens falls short of its target. With
    ``repeat`` the returned tokens meet the targets: rows come ``chance * weight`` times on
    average, those of such combinations more than once. The fraction is drawn by id and ``seed``,
    so copies of a row are drawn alike, and so are rows of a combination without an id; null texts
    count as empty. Columns may have any names.

    Documents stay in their partitions: each needs only the chance of its combination, so what
    moves is the small table of combinations. Topics are found twice for that, once to count tokens.
    """
    chances = planned_chances(described(docs, id_col, text_col, source_col, lang_col), share, targets)
    # Marked so that Spark keeps the topics where they are, instead of finding them once more to filter by them.
    topic = topic_of.asNondeterministic()(text_col)
    rows = docs.select(
        F.struct("*").alias("row"), unit(F.xxhash64(F.lit(seed), F.col(id_col))).alias("place"),
        margin(source_col).alias("source"), margin(lang_col).alias("lang"), topic.alias("topic"),
    )
    times = F.col("chance") * F.col("weight")
    copies = F.floor(times) + (F.col("place") < times - F.floor(times)).cast("long")
    copies = copies if repeat else (F.col("place") < F.col("chance")).cast("long")
    drawn = rows.join(chances, list(MARGINS)).select("row", copies.alias("copies")).filter("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_documents(read_corpus(spark, tables_dir))
