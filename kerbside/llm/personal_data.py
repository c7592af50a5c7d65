"""Personal data in free text, found by growing spans around anchors.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and words
that announce an identifier. Around each anchor a small parser walks to the borders of the
address or number and checks it. Text without anchors is never looked at twice, and every
parser moves forward only, so the time grows with the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.spans import Span, count_kind, listed, map_spans
from kerbside.llm.texts import read_corpus

# The forms that are always reported, in the order of the output.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

# Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "customer id", "driver license")

# Letters and digits of an IBAN by country.
IBAN_LENGTHS = {code: int(n) for n, codes in (row.split(":") for row in (
    "15:NO", "16:BE", "18:DK FK FO FI GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
    "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
    "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
)) for code in codes.split()}

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:?#]+:[^\s/@?#]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[ :=#]{1,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})", re.I | re.A)
ANCHOR = r"[@+0-9]|://"


def anchors() -> ahocorasick.Automaton:
    """Finds the anchors in texts whose ASCII letters are in lower case."""
    automaton = ahocorasick.Automaton()
    for sign, kind in [("@", "@"), ("+", "+"), ("://", "/"), *((str(d), "0") for d in range(10))]:
        automaton.add_word(sign, (kind, len(sign)))
    for cue in CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def only_digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def is_iban(text: str) -> bool:
    packed = re.sub("[ -]", "", text).upper()
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", packed):
        return False
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def iban_end(text: str) -> int:
    """Where the IBAN that ``text`` begins with ends, or 0. Words may follow it."""
    ends = [i for i, c in enumerate(text, 1) if c.isalnum()]
    length = IBAN_LENGTHS.get(text[:2].upper(), len(ends))
    if length > len(ends) or text[ends[length - 1]:][:1].isalnum():
        length = len(ends)
    return next((ends[n - 1] for n in (length, len(ends)) if is_iban(text[:ends[n - 1]])), 0)


def account_end(text: str, start: int) -> tuple[int, int] | None:
    """The number announced by a cue that ends at ``start``: an IBAN with right check digits, or
    its leading run of words with digits, six digits or more."""
    found = ACCOUNT.match(text, start)
    if not found:
        return None
    begin, value = found.start(1), found[1]
    if length := iban_end(value):
        return begin, begin + length
    number = re.match(r"[A-Za-z]{0,3}[0-9]+(?:[ -][0-9]+)*", value)
    if number and 6 <= len(only_digits(number[0])) <= 20:
        return begin, begin + number.end()
    return None


def personal_spans(automaton: ahocorasick.Automaton, text: str) -> Iterator[Span]:
    """Spans of a text in the order of its anchors. Within a kind they never overlap."""
    email_end = ip_end = card_end = phone_end = account_to = 0
    # Bytes fold A-Z only, so all positions stay.
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (anchor, length) in automaton.iter(folded):
        at = last + 1 - length
        if anchor == "0":
            if at >= ip_end:
                found = IP.match(text, at)
                ip_end = found.end() if found else DIGITS.match(text, at).end()
                if found and is_ip(found[0]):
                    yield "ip", at, ip_end, None
            if at >= card_end and (found := CARD.match(text, at)):
                card_end = found.end()
                number = only_digits(found[0])
                if 16 <= len(number) <= 19 and passes_luhn(number):
                    yield "card", at, card_end, None
        elif anchor == "@":
            start = at
            while start > email_end and LOCAL.match(text, start - 1):
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                email_end = found.end()
                yield "email", start, email_end, None
        elif anchor == "+":
            if at >= phone_end and (found := PHONE.match(text, at)):
                phone_end = found.end()
                if 8 <= len(only_digits(found[0])) <= 15:
                    yield "phone", at, phone_end, None
        elif anchor == "/":
            if found := LOGIN.match(text, at):
                yield "login", at + 3, found.end(), None
        elif at >= account_to and not (at and text[at - 1].isalnum()):
            if number := account_end(text, last + 1):
                account_to = number[1]
                yield "account", *number, None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, by kind as in ``KINDS``, then by start.

    ``email``, ``ip``, ``card`` and ``phone`` are the fixed forms; ``login`` is a user name and
    password before the host of a URL, ``account`` a number after a word that announces one.
    Positions count code points, the end is exclusive. Null and empty texts give no spans, equal
    rows equal spans; other columns are ignored.
    """
    automaton = anchors()

    def find(text: str) -> list[Span]:
        return sorted(personal_spans(automaton, text), key=lambda s: (KINDS.index(s[0]), s[1]))

    def may_hold(texts: pa.Array) -> pa.Array:
        return pc.fill_null(pc.match_substring_regex(texts, ANCHOR), False)

    return map_spans(docs, id_col, text_col, find, may_hold)


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_personal_data(read_corpus(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count_kind("spans", k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
