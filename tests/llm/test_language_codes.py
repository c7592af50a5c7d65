"""Language identification: codewords, held-out accuracy and odd rows."""

import itertools
import random

import numpy as np

from kerbside.llm import language_codes as codes

# Made-up languages: each builds its words from syllables of its own and some common ones.
SYLLABLES = {
    "aa": ["tha", "ing", "er"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oux", "er"], "dd": ["ción", "ado", "er"],
    "ee": ["zky", "owa", "er"], "ff": ["ähä", "kku", "er"], "gg": ["ije", "vlj", "er"],
}


def corpus(spark, languages, rows, seed=1):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=3))
    data = [(i, " ".join(word(x) for _ in range(12)), x) for i in range(rows) for x in [rng.choice(languages)]]
    return spark.createDataFrame(data, "doc_id long, text string, lang string")


def test_codewords_differ_in_enough_bits_to_correct_errors():
    for n in (3, 4, 5, 7, 20):
        code = codes.codewords(n)
        assert code.shape[0] == n and set(np.unique(code)) == {-1, 1}
        least = min(np.sum(a != b) for a, b in itertools.combinations(code, 2))
        assert least >= {3: 2, 4: 4, 5: 8}.get(n, 5)
        assert all(abs(column.sum()) < n for column in code.T)


def test_held_out_accuracy(spark):
    for languages in (list(SYLLABLES)[:2], list(SYLLABLES)):
        docs = corpus(spark, languages, 600)
        model = codes.fit(docs.filter(~codes.held_out()))
        found = codes.identify_languages(docs.filter(codes.held_out()), model).join(docs, "doc_id").collect()
        assert len(found) > 100
        assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
        assert all(0 <= r["score"] <= 1 for r in found)


def test_a_wrong_bit_is_outvoted():
    code = codes.codewords(5)
    model = codes.Model(list("abcde"), code, np.zeros((codes.BUCKETS, code.shape[1]), np.float32), np.ones(code.shape) / 15)
    model.weights[codes.ngram_buckets("x")[0]] = code[3] * 9.0
    model.weights[codes.ngram_buckets("x")[0], 2] *= -1
    assert codes.decode(model, "x")[0] == "d"


def test_mixed_text_is_ambiguous(spark):
    docs = corpus(spark, ["aa", "bb"], 300)
    model = codes.fit(docs)
    mixed = spark.createDataFrame([(1, "er er er"), (2, "thaing thaerer ingthaer")], "doc_id long, text string")
    got = {r["doc_id"]: r["ambiguous"] for r in codes.identify_languages(mixed, model).collect()}
    assert got == {1: True, 2: False}


def test_odd_rows(spark):
    model = codes.fit(corpus(spark, ["aa", "bb"], 100))
    data = [(1, None), (2, ""), (3, "12 ½ !"), (4, "schung " * 300_000), (4, "schung " * 300_000), (5, "ŁŁ")]
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "'x' as lang_pred", "0 as score")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in codes.identify_languages(docs, model).collect())
    assert got[:5] == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (4, "bb")] and got[5][1] in ("aa", "bb")
    assert codes.identify_languages(docs.limit(0), model).count() == 0


def test_nothing_or_one_language_to_learn(spark):
    docs = corpus(spark, ["aa"], 20)
    nothing = codes.fit(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {r["lang_pred"] for r in codes.identify_languages(docs, nothing).collect()} == {"und"}
    assert {r["lang_pred"] for r in codes.identify_languages(docs, codes.fit(docs)).collect()} == {"aa"}
