"""Topics of texts, given as word counts: latent Dirichlet allocation by variational inference.

Every pass over the texts finds the topics of each one under the present word weights, then moves the
weights towards the words that the texts gave to each topic. Tasks work through many texts at once and
add up weights per word; Spark sums them over the tasks. Only the model, one weight per word and topic,
passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 14
CLOSE = 1e-3
ROUNDS = 200


class Topics(NamedTuple):
    """``weights`` has a row per word and a column per topic; ``prior`` is the weight of each topic in any text."""

    weights: np.ndarray
    prior: np.ndarray

    def leading_words(self, n: int) -> list[list[int]]:
        """For each topic the ``n`` words of greatest weight, greatest first."""
        return np.argsort(-self.weights, axis=0, kind="stable")[:n].T.tolist()


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of log gamma, by its series at x + 6."""
    y, u = x + 6, x * (x + 5)
    r = 1 / (y * y)
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r / 252)) - (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))


def trigamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ``digamma``."""
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7)


def topics_of_texts(given: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of each text, and its count of each word split between the topics.

    ``given`` holds the weight of every topic for each text and word, ``counts`` how often the text has the
    word. The weights are the fixed point of a step that converges slowly, so each two steps are followed by a
    leap along the way they went (SQUAREM). After ``ROUNDS`` leaps only plain steps follow, which always converge.
    """
    def split(weights, given, counts):
        share = np.exp(digamma(weights))
        return share, counts / ((given @ share[:, :, None])[:, :, 0] + 1e-100)

    def step(weights, given, counts):
        share, per_share = split(weights, given, counts)
        return share * (given.transpose(0, 2, 1) @ per_share[:, :, None])[:, :, 0] + prior

    found = np.empty((len(counts), len(prior)))
    open_, weights = np.arange(len(counts)), counts.sum(1)[:, None] / len(prior) + prior
    left, left_counts, rounds = given, counts, 0
    while len(open_):
        once = step(weights, left, left_counts)
        twice = step(once, left, left_counts)
        first, second = once - weights, twice - once
        bend = second - first
        far = np.sqrt((first**2).sum(1) / np.maximum((bend**2).sum(1), 1e-300)).clip(1)[:, None]
        leap = np.maximum(weights + 2 * far * first + far**2 * bend, prior)
        done = np.abs(second).mean(1) <= CLOSE
        found[open_] = twice
        rounds += 1
        weights = np.where(done[:, None] | (rounds > ROUNDS), twice, leap)
        if done.mean() >= 0.25 or rounds > ROUNDS:
            open_, weights, left, left_counts = open_[~done], weights[~done], left[~done], left_counts[~done]
    share, per_share = split(found, given, counts)
    return found, share[:, None, :] * per_share[:, :, None] * given


def blocks(counted: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of like length together: their places in the batch, and word numbers and counts padded with zeros."""
    lists, values = counted.field("indices"), counted.field("values").flatten().to_numpy()
    words, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    start, order = np.cumsum(size) - size, np.argsort(-size, kind="stable")
    order, at = order[:np.count_nonzero(size)], 0
    while at < len(order):
        longest = size[order[at]]
        rows = order[at:at + max(1, PLACES // longest)]
        inside = np.arange(longest) < size[rows][:, None]
        place = np.where(inside, start[rows][:, None] + np.arange(longest), 0)
        yield rows, np.where(inside, words[place], 0), np.where(inside, values[place], 0.0)
        at += len(rows)


def word_shares(topics: Topics) -> np.ndarray:
    return np.exp(digamma(topics.weights) - digamma(topics.weights.sum(0)))


def one_pass(texts: DataFrame, topics: Topics) -> tuple[np.ndarray, np.ndarray, int]:
    """Words that all texts gave to each topic, the sum of the texts' expected log shares, and the number of texts."""
    size, k = topics.weights.shape
    shared = texts.sparkSession.sparkContext.broadcast((word_shares(topics), topics.prior))
    names = [f"topic_{t}" for t in range(k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, prior = shared.value
        total, logs, n = np.zeros((size, k)), np.zeros(k), 0
        for batch in batches:
            for rows, words, counts in blocks(batch.column("counted")):
                weights, parts = topics_of_texts(given[words], counts, prior)
                order = np.argsort(words, axis=None, kind="stable")
                ordered = words.ravel()[order]
                first = np.flatnonzero(np.diff(ordered, prepend=-1))
                total[ordered[first]] += np.add.reduceat(parts.reshape(-1, k)[order], first)
                logs += (digamma(weights) - digamma(weights.sum(1))[:, None]).sum(0)
                n += len(rows)
        seen = np.flatnonzero(total.any(1))
        # The log shares go along as one more word, numbered -1.
        rows = np.vstack([total[seen], logs])
        texts_of = np.append(np.zeros(len(seen), np.int64), n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(texts_of), *map(pa.array, np.ascontiguousarray(rows.T))],
            ["word", "texts", *names],
        )

    sums = (
        texts.select(F.unwrap_udt("features").alias("counted"))
        .mapInArrow(run, ", ".join(["word long", "texts long", *(f"{c} double" for c in names)]))
        .groupBy("word").agg(F.sum("texts").alias("texts"), *(F.sum(c).alias(c) for c in names)).toArrow()
    )
    shared.unpersist()
    word, values = sums["word"].to_numpy(), np.column_stack([sums[c].to_numpy() for c in names])
    total = np.zeros((size, k))
    total[word[word >= 0]] = values[word >= 0]
    return total, values[word < 0].sum(0), int(sums["texts"].to_numpy().sum())


def better_prior(prior: np.ndarray, logs: np.ndarray, texts: int, pace: float) -> np.ndarray:
    """``prior`` after a Newton step towards the one that makes the texts' shares likeliest."""
    slope = texts * (digamma(prior.sum()) - digamma(prior)) + logs
    curve = -texts * trigamma(prior)
    shift = (slope / curve).sum() / (1 / (texts * trigamma(prior.sum())) + (1 / curve).sum())
    moved = prior - pace * (slope - shift) / curve
    return moved if (moved > 0).all() else prior


def learn_topics(texts: DataFrame, topics: int, passes: int = 10, seed: int = 7) -> Topics:
    """Topics of all ``texts`` by their column ``features`` (vectors of word counts), read once in each pass.

    Start, pace and priors are those of Spark's online LDA over whole passes. Store ``texts`` before.
    """
    start = LDA(k=topics, maxIter=0, seed=seed, optimizer="online", subsamplingRate=1.0).fit(texts)
    model = Topics(start.topicsMatrix().toArray(), np.full(topics, 1 / topics))
    for n in range(1, passes + 1):
        pace = (1024 + n) ** -0.51
        total, logs, count = one_pass(texts, model)
        weights = (1 - pace) * model.weights + pace * (total + 1 / topics)
        model = Topics(weights, better_prior(model.prior, logs, count, pace) if count else model.prior)
    return model


def with_main_topic(texts: DataFrame, topics: Topics) -> DataFrame:
    """``texts`` with ``topic`` and ``topic_weight``, the share of its main topic, in place of ``features``.

    A text without words has topic 0 with weight 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast((word_shares(topics), topics.prior))
    counted = texts.withColumn("counted", F.unwrap_udt("features")).drop("features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, prior = shared.value
        for batch in batches:
            topic, weight = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for rows, words, counts in blocks(batch.column("counted")):
                weights, _ = topics_of_texts(given[words], counts, prior)
                topic[rows], weight[rows] = weights.argmax(1), weights.max(1) / weights.sum(1)
            yield (
                batch.drop_columns(["counted"])
                .append_column("topic", pa.array(topic)).append_column("topic_weight", pa.array(weight))
            )

    schema = counted.drop("counted").withColumns({"topic": F.lit(0), "topic_weight": F.lit(0.0)}).schema
    return counted.mapInArrow(run, schema)
