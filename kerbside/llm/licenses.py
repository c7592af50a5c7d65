"""Licence notices and licence files in a corpus, by lookup of canonical digests.

Texts are brought to one form: lower case, no punctuation, single spaces, no copyright lines,
one spelling for words that are written in several ways. A text or line then is a known licence
exactly if its digest is that of a known one. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.texts import read_corpus

# One-line notices by licence (SPDX identifiers). Licence files lie in the folder "known_licenses",
# named by licence; a second wording has a note in brackets after it.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License")',
        "This project is licensed under the Apache License 2.0.",
    ),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
    ),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Released under the 3-Clause BSD License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0-1.0": ("Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright."),
}

# Spellings that mean the same in a licence, and the one that stands for them.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "favour": "favor", "honour": "honor", "non commercial": "noncommercial",
    "share alike": "sharealike", "copyright holders": "copyright holder", "per cent": "percent", "version": "v",
}

COPYRIGHT_LINE = r"^[^\p{L}\p{N}©]*(©|c\)|copyright\s*(©|\(c\)|\d|[^\p{L}\s])|copyright\s+(by\s+)?[^.]*\d{4})"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without blank and copyright lines."""
    lines = F.filter(F.split(F.lower(text), "\n", -1), lambda x: ~x.rlike(COPYRIGHT_LINE))
    return F.filter(F.transform(lines, _canonical), lambda x: x != "")


def _canonical(line: Column) -> Column:
    line = F.concat(F.lit(" "), F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for written, usual in SPELLINGS.items():
        line = F.replace(line, F.lit(f" {written} "), F.lit(f" {usual} "))
    return F.trim(line)


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of all known notices and files: a fixed table that comes with the library."""
    texts = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    texts += [(path.stem.split(" ")[0], path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))]
    known = spark.createDataFrame(texts, "license string, text string")
    return known.select(whole_digest(canonical_lines(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"])


def whole_digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct id of ``docs``: ``file_license``, the licence whose text the whole
    document is, or null, and ``licenses``, all licences that the document or one of its lines
    states, in alphabetical order.

    Null, empty and blank texts state none. Rows with the same id are taken together; other
    columns are ignored. Documents without a licence appear with null and an empty list.
    """
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.coalesce(text_col, F.lit(""))).alias("lines"))
    digests = lines.select(
        "id", whole_digest(F.col("lines")).alias("whole"),
        F.explode_outer(F.array_distinct(F.concat(
            F.array(whole_digest(F.col("lines"))), F.transform("lines", lambda x: F.sha2(x, 256))
        ))).alias("digest"),
    )
    stated = digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest", "left")
    return stated.groupBy("id").agg(
        F.min(F.when(F.col("digest") == F.col("whole"), F.col("license"))).alias("file_license"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    ).withColumnRenamed("id", id_col)


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_licenses(read_corpus(spark, tables_dir))
