"""Secrets in free text, rated by how many guesses an attacker would need.

Places where a credential can stand (after words such as "password", in key formats, in long
hexadecimal runs) give candidate values. Each value is cut into the cheapest sequence of common
words, dates, repeats, keyboard walks and brute-force characters by dynamic programming; the
cost in bits is what a guesser who knows these habits would have to try.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.spans import Span, count_kind, listed, map_spans
from kerbside.llm.texts import change_rows, read_corpus

# The forms that are always reported, in the order used for equal starts.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "guess")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Looser credential contexts; their values count only if they are hard to guess. The group ``prose``
# marks those that ordinary sentences have too.
CONTEXT = re.compile(
    r"""(?:(?:password|passwd|passphrase|pwd|secret|token|api[_ -]?key|private[_ -]?key|credential|bearer|authorization)"""
    r"""(?:[_ -]?(?:access|key|value|base64|prod|production|staging|live|dev|test|[0-9]{1,3})){0,3}"""
    r"""(?:["']?\x20{0,8}(?:=>|->|[:=])|(?P<prose>\x20{1,8}is:?))\x20{0,8}["'`]?(?:(?:bearer|basic)\x20{1,8})?"""
    r"""|(?P<bearer>bearer\x20{1,8}))["'`]?(?P<value>[!#-&(-_a-~]{8,})""", re.I | re.A
)
# Marks after a value that belong to the text around it.
CLOSING = ".,;:)]}>"
MAY_HOLD = (
    r"(?i:passw|secret|token|api[_ -]?key|passphrase|pwd|private[_ -]?key|credential|bearer|authorization)"
    r"|AKIA|[0-9a-f]{24}"
)

# Words that people build passwords from, most usual first.
COMMON_WORDS = (
    "password", "admin", "welcome", "qwerty", "letmein", "monkey", "dragon", "master", "login", "princess", "sunshine",
    "football", "baseball", "shadow", "secret", "super", "hello", "freedom", "whatever", "trust", "hunter", "summer",
    "winter", "spring", "autumn", "monday", "friday", "january", "june", "july", "august", "love", "test", "user",
    "root", "guest", "change", "default", "example", "sample", "token", "access", "key", "pass", "your", "here", "the",
    "my", "new", "none", "null", "true", "false", "value", "string", "placeholder", "redacted", "hidden", "company",
)
LEET = str.maketrans("013457@$!", "oieastasi")
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "01234567890")
DATE = re.compile(
    r"(?:(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d)", re.A
)
NEXT_KEY = {(row[i], row[i + d]) for row in KEYBOARD for d in (1, -1) for i in range(len(row)) if 0 <= i + d < len(row)}
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
SPAN_BITS = 1.0


def alphabet_bits(value: str) -> float:
    """Bits for one brute-force character, from the kinds of characters in the value."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value):
        return 4.0 if re.search("[a-fA-F]", value) else math.log2(10)
    sizes = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 33))
    return math.log2(sum(size for kind, size in sizes if re.search(kind, value)) or 2)


def run_ends(value: str, period: int) -> list[int]:
    """For every position, where the text stops repeating itself after ``period`` characters."""
    ends, n = [0] * len(value), len(value)
    for i in range(n - 1, -1, -1):
        if i + period < n and value[i] == value[i + period]:
            ends[i] = ends[i + 1] if i + 1 < n and ends[i + 1] > i + 1 + period else i + period + 1
        else:
            ends[i] = i
    return ends


def walk_ends(value: str) -> list[int]:
    """For every position, where a walk over neighbouring keys or letters from it ends."""
    ends = [i + 1 for i in range(len(value))]
    for i in range(len(value) - 2, -1, -1):
        if (value[i], value[i + 1]) in NEXT_KEY:
            ends[i] = ends[i + 1]
    return ends


def guess_bits(value: str) -> float:
    """log2 of the guesses for ``value``: the least cost over all ways to cut it into spans.

    Costs: a word its rank (one bit more with capitals or digits for letters), a date about
    15 bits, a repeat its first block and count, a keyboard walk its first key and length, any
    other character its share of the alphabet. Each patterned span costs ``SPAN_BITS`` more.
    The time grows with the length of the value. An empty value costs nothing.
    """
    n, each = len(value), alphabet_bits(value)
    low = value.lower()
    plain = low.translate(LEET)
    walks, repeats = walk_ends(low), [(p, run_ends(value, p)) for p in (1, 2, 3, 4, 8)]
    best = [0.0] + [math.inf] * n

    def reach(end: int, bits: float) -> None:
        best[end] = min(best[end], bits)

    for i in range(n):
        here = best[i]
        reach(i + 1, here + each)
        for end in range(i + 2, min(n, i + LONGEST_WORD) + 1):
            if rank := RANKS.get(plain[i:end]):
                changed = value[i:end] != plain[i:end]
                reach(end, here + SPAN_BITS + math.log2(rank + 1) + changed)
        if found := DATE.match(value, i):
            reach(found.end(), here + SPAN_BITS + (7 if found.end() - i == 4 else 15))
        if (length := walks[i] - i) >= 3:
            reach(walks[i], here + SPAN_BITS + math.log2(47) + math.log2(length))
        for period, ends in repeats:
            if (length := ends[i] - i) >= max(3, 2 * period):
                reach(ends[i], here + SPAN_BITS + period * each + math.log2(length))
    return best[n]


def secret_spans(text: str, least_bits: float) -> list[Span]:
    values = [("assign", m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    values += [("access", m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    values += [("hex", m.span(), m[0]) for m in HEX.finditer(text) if len(m[0]) >= 24]
    fixed = sorted(span for _, span, _ in values)
    reach = list(accumulate((end for _, end in fixed), max, initial=0))
    spans = [(kind, *span, guess_bits(value)) for kind, span, value in values]
    for m in CONTEXT.finditer(text):
        (start, end), value = m.span("value"), m["value"]
        if reach[bisect_left(fixed, (start + 1, 0))] >= start + len(value.rstrip(CLOSING)):
            continue
        if (m["prose"] or m["bearer"]) and not re.search("[0-9]", value):
            continue
        if (bits := guess_bits(value)) >= least_bits:
            spans.append(("guess", start, end, bits))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bits: float = 45.0
) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, by start, then by kind as in ``KINDS``.

    ``assign``, ``access`` and ``hex`` are the fixed forms and always reported, each with the
    guess cost of its value; ``guess`` is a value in a looser credential context that takes
    ``least_bits`` or more, and holds a digit if the context is one of ordinary sentences. It is
    left out where a fixed form covers it, and overlaps one that ends early. Positions count code points, the end is exclusive.
    Null and empty texts give no spans, equal rows equal spans; other columns are ignored.
    """

    def may_hold(texts: pa.Array) -> pa.Array:
        return pc.fill_null(pc.match_substring_regex(texts, MAY_HOLD), False)

    return map_spans(docs, id_col, text_col, lambda text: secret_spans(text, least_bits), may_hold)


def mask_secrets(docs: DataFrame, text_col: str = "text", least_bits: float = 45.0) -> DataFrame:
    """``docs`` with every secret span of its text replaced by ``[SECRET]``; all rows and columns stay.

    Runs inside the tasks that hold the texts: nothing is joined or shuffled.
    """

    def clean(text: str) -> str:
        out, done = [], 0
        for _, start, end, _ in secret_spans(text, least_bits):
            if start >= done:
                out += [text[done:start], "[SECRET]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def mask(part: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        near = pc.fill_null(pc.match_substring_regex(texts, MAY_HOLD), False).to_pylist()
        new = [clean(t.as_py()) if x else t.as_py() for t, x in zip(texts, near, strict=True)]
        return part.set_column(place, text_col, pa.array(new, texts.type))

    place = docs.columns.index(text_col)
    return change_rows(docs, text_col, mask)


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_secrets(read_corpus(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count_kind("spans", k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["bits"])).alias("most_guess_bits"),
    )
