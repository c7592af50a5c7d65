"""From raw documents to packed training windows.

Every stage takes the documents that the one before has kept and returns documents, the last one
the pieces of the packed windows. Each result is written before the next stage reads it, so a
stage never repeats the work of earlier ones, and lost executors cost no more than their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.credentials import mask_secrets
from kerbside.llm.mixing import draw_documents
from kerbside.llm.packing import pack_documents, word_tokenizer
from kerbside.llm.repetition import keep_good_texts
from kerbside.llm.shingle_join import drop_near_duplicates
from kerbside.llm.texts import read_corpus, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short and repetitive documents."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics come closer to equal shares; those of
    rare ones can come several times."""
    return draw_documents(docs, repeat=True)


def packed_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the documents into windows of 4096 tokens or fewer."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packed_windows", packed_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed windows of the stored table ``documents``."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
