"""Repetition on the suffix array against brute force, and the quality verdicts."""

import random
import re

import pyarrow as pa

from kerbside.llm import repetition
from kerbside.llm.texts import split_words


def brute_lengths(words):
    def common(i, j):
        k = 0
        while max(i, j) + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        return k

    return [max((common(i, j) for j in range(len(words)) if i != j), default=0) for i in range(len(words))]


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(twice)


def test_repeat_lengths_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        docs = [[rng.choice("abcd") for _ in range(rng.randint(0, 25))] * rng.choice([1, 1, 2, 3]) for _ in range(4)]
        words = split_words(pa.array([" ".join(d) for d in docs]))
        assert list(repetition.repeat_lengths(words.row, words.code)) == [x for d in docs for x in brute_lengths(d)]


def test_measures_equal_brute_force_on_odd_texts(spark):
    rng = random.Random(4)
    parts = ["a", "b", "é", "😀", " ", "\u0085", "\x1c", " ", " ", "\n", "\n", "\t", "\x0b", "#", "<b>", "a b c"]
    texts = [None, "", " \n ", "a", *("".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words")
    got = {r[0]: tuple(r)[1:6] for r in repetition.judge_quality(docs).collect()}
    assert got == {i: brute_measures(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    word = lambda i: f"w{i}"
    plain = " ".join(map(word, range(400)))
    passage = " ".join(map(word, range(120)))
    data = [
        (1, plain), (2, " ".join(map(word, range(49)))), (3, "buy now " * 100), (4, f"{plain} {passage}"),
        (5, " ".join(f"{word(i)} " + " ".join(f"s{k}" for k in range(12)) for i in range(9)) + " " + plain), (6, None), (1, plain),
    ]
    rows = repetition.judge_quality(spark.createDataFrame(data, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in rows}
    assert len(rows) == len(data)
    assert got == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (False, True), 6: (True, False)}


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b " * 500_000)], "doc_id long, text string")
    row = repetition.judge_quality(docs).first()
    assert (row["n_words"], row["n_repeat_words"], row["longest_repeat"]) == (1_000_000, 1_000_000, 999_998)
    assert repetition.judge_quality(docs.limit(0)).count() == 0
