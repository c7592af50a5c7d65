"""Fill-in-the-middle examples against a token-by-token version, on texts made up for the test."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from kerbside.llm import infilling

ODD = [None, "", " ", " \n\t ", "word", " word", "word ", "é ü ß  日本 語 x", "a<P>b c d", "<S>", "<M", "x <", "< S > <"]


def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abé日<SPM>😀", k=rng.randint(1, 6)))
    gap = lambda: "".join(rng.choices(" \n\t\r\v\f", k=rng.randint(1, 3)))
    made = [gap()[1:] + "".join(word() + gap() for _ in range(n)) for n in [1, 2, 3, 15, 16, 17, 255, 256, 257, 5000] * 20]
    return [*ODD, *made, *[t.strip() for t in made]]


def tokens(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")


def expected(i, text):
    text, parts = text or "", tokens(text)
    h1, h2, h3, h4 = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 50:
        return len(parts), "plain", None, None, text
    a, b = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    p, m, s = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h4 % 100 < 80:
        return len(parts), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(parts), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_equal_a_plain_version_and_restore_the_text(spark):
    data = list(enumerate(texts()))
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "'x' as output", "1 as n", "2 as id")
    made = infilling.infilling_examples(docs).withColumn("back", infilling.original_text(infilling.F.col("output"), infilling.F.col("form")))
    got = {r["doc_id"]: tuple(r)[1:] for r in made.collect()}
    assert got == {i: (*expected(i, t), t or "") for i, t in data}
    assert {row[1] for row in got.values()} == {"plain", "psm", "spm"}


def test_every_rank_is_found_in_the_skip_list():
    data = [t for t in texts() if t is None or len(t) < 4000]
    lanes = infilling.skip_list(infilling.token_lane(pa.array(data).slice(2)))
    assert len(lanes) == 3
    parts = [tokens(t) for t in data[2:]]
    for rank in [*range(40), 255, 256, 257, 258, 300]:
        want = [len("".join(p[:rank])) for p in parts]
        assert infilling.chars_before(lanes, np.full(len(parts), rank)).tolist() == want


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.infilling_examples(docs).count() == 0
    twice = spark.createDataFrame([(4, "one two three")] * 2 + [(None, "x")], "doc_id long, text string")
    rows = infilling.infilling_examples(twice).collect()
    assert len(rows) == 3 and rows[0] == rows[1]
