"""Fill-in-the-middle examples: a text's middle moves to its end, for a model to learn infilling.

Texts are cut between tokens, a token being a word with the white space before it. Where the
token of some rank begins is found in an indexable skip list: every node of a lane knows how many
tokens and how many code points it spans, and each lane above holds one node for sixteen of the
lane below. A search walks along a lane as long as a node's tokens fit into the rank, adds up
code points on its way, and goes on one lane lower.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.texts import map_texts, read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FAN = 16


class Lane(NamedTuple):
    """Nodes of all texts in order; those of text ``i`` are ``first[i]`` to below ``first[i + 1]``."""

    first: np.ndarray
    tokens: np.ndarray
    chars: np.ndarray


def token_lane(texts: pa.Array) -> Lane:
    """The lowest lane: one node for each token of every text. White space after the last word is a
    token of its own; only ASCII white space counts (space, tab to carriage return)."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    white = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.zeros(len(data), bool)
    last[:-1] = ~white[:-1] & white[1:]
    last[ends[1:][np.diff(ends) > 0] - 1] = True
    at = np.flatnonzero(last)
    chars = np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)[at]
    return Lane(np.searchsorted(at, ends), np.ones(len(at), np.int64), np.diff(chars, prepend=0))


def skip_list(lane: Lane) -> list[Lane]:
    """All lanes above the given lowest one, up to that with at most ``FAN`` nodes for any text."""
    lanes = [lane]
    while (count := np.diff(lanes[-1].first)).max(initial=0) > FAN:
        low = lanes[-1]
        first = np.concatenate([[0], np.cumsum(-(-count // FAN))])
        text = np.repeat(np.arange(len(count)), np.diff(first))
        starts = low.first[text] + (np.arange(first[-1]) - first[text]) * FAN
        lanes.append(Lane(first, np.add.reduceat(low.tokens, starts), np.add.reduceat(low.chars, starts)))
    return lanes


def chars_before(lanes: list[Lane], rank: np.ndarray) -> np.ndarray:
    """For every text, the code points before its token number ``rank``, or all if it has no more."""
    left, chars = rank.astype(np.int64), np.zeros(len(rank), np.int64)
    place = np.zeros(len(rank), np.int64)
    for lane in reversed(lanes):
        place *= FAN
        moving = np.arange(len(rank))
        while len(moving):
            node = lane.first[moving] + place[moving]
            inside = node < lane.first[moving + 1]
            moving, node = moving[inside], node[inside]
            fits = lane.tokens[node] <= left[moving]
            moving, node = moving[fits], node[fits]
            left[moving] -= lane.tokens[node]
            chars[moving] += lane.chars[node]
            place[moving] += 1
    return chars


def draws(seed: int, ids: pa.Array) -> np.ndarray:
    """Four whole numbers below 2^32 for every id, from the hash of the seed and the id."""
    digests = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist()]
    return np.frombuffer(b"".join(digests), ">u4").astype(np.int64).reshape(-1, 4)


def infilling_examples(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 50, suffix_first: int = 80, seed: int = 42
) -> DataFrame:
    """One row per row of ``docs``: id, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``.

    ``percent`` of the texts are cut at two random tokens into prefix, middle and suffix. Of these,
    ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``.
    All other texts are ``plain`` and stay as they are, and so are empty ones and those that hold a
    mark themselves. A null text counts as empty, a null id as an empty one. Draws depend on seed
    and id alone, so rows with one id are drawn alike. Other columns of ``docs`` are not read.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        lanes = skip_list(token_lane(part.column(1)))
        n = np.diff(lanes[0].first)
        drawn = draws(seed, part.column(0))
        ranks = drawn[:, :2] % (n + 1)[:, None]
        starts, ends = chars_before(lanes, ranks.min(1)), chars_before(lanes, ranks.max(1))
        forms, outputs = [], []
        for text, a, b, (_, _, cut, order) in zip(part.column(1).to_pylist(), starts, ends, drawn, strict=True):
            if not text or cut % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                forms.append("plain")
                outputs.append(text or "")
                continue
            before, middle, after = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
            forms.append("spm" if order % 100 < suffix_first else "psm")
            outputs.append(after + before + middle if forms[-1] == "spm" else before + after + middle)
        plain = np.array([form == "plain" for form in forms], bool)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(n), pa.array(forms, pa.string()), pa.array(starts, mask=plain),
             pa.array(ends - starts, mask=plain), pa.array(outputs, pa.string())],
            ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_texts(docs, id_col, text_col, schema, work).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "spm", F.concat(part[2], part[3], part[1]))
        .when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(output)
    )


def run_infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the examples of all documents, and of the texts restored from them."""
    digest = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(original_text(F.col("output"), F.col("form")), 256)}
    return infilling_examples(read_corpus(spark, tables_dir)).withColumns(digest).drop("output")
