"""Shards of nearly equal bytes that hold like documents, cut by a k-d tree.

The tree starts with all documents. A node that must fill several shards is split along the
metadata dimension in which its documents differ most, at the point that gives each side the
bytes of its shards. The split points come from histograms that Spark adds up, refined where the
wanted point falls, so no document and no sorted list leaves the executors. Equal texts have
equal places in every dimension and stay together unless their group is larger than a shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kerbside.llm.texts import read_corpus, unit
from kerbside.session import checkpointed

ROW_BYTES = 16
BINS = 1024
# Rows that are numbered in one piece.
RUN = 100_000


def text_dimensions() -> dict[str, Column]:
    """What the tree can split by: the length of a text, and its bytes per character, which tells
    scripts apart."""
    text = F.coalesce("text", F.lit(""))
    return {
        "length": F.log2(F.octet_length(text) + F.lit(1.0)),
        "script": F.octet_length(text) / F.greatest(F.char_length(text), F.lit(1)),
    }


def split_points(rows: DataFrame, nodes: dict[int, int], dims: list[str], spread: dict[str, float]) -> DataFrame:
    """For each node that fills more than one shard: the dimension and the place of its cut.

    The cut is found in three histograms: by the dimension, then by text within the bin that
    holds the wanted point, then by id within the bin of texts.
    """
    spark = rows.sparkSession
    ends = [f(d).alias(f"{f.__name__}_{d}") for d in dims for f in (F.min, F.max)]
    split = {}
    for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect():
        leaves = nodes[r["node"]]
        widest = max(dims, key=lambda d: (r[f"max_{d}"] - r[f"min_{d}"]) / (spread[d] or 1.0))
        split[r["node"]] = {
            "node": r["node"], "dim": widest, "low": r[f"min_{widest}"], "width": (r[f"max_{widest}"] - r[f"min_{widest}"]) or 1.0,
            "want": r["bytes"] * (leaves // 2) / leaves, "cut0": None, "cut1": None, "cut2": None,
        }
    schema = "node int, dim string, low double, width double, want double, cut0 int, cut1 int, cut2 int"
    for step in range(3):
        cuts = spark.createDataFrame([tuple(s.values()) for s in split.values()], schema)
        binned = with_bins(rows, cuts, dims)
        near = F.lit(True)
        for k in range(step):
            near &= F.col(f"bin{k}") == F.col(f"cut{k}")
        sums: dict[int, list[tuple[int, int]]] = {}
        for node, place, size in binned.filter(near).groupBy("node", f"bin{step}").agg(F.sum("size")).collect():
            sums.setdefault(node, []).append((place, size))
        for node, s in split.items():
            s[f"cut{step}"] = BINS
            for place, size in sorted(sums.get(node, [])):
                if s["want"] < (size if step < 2 else size / 2):
                    s[f"cut{step}"] = place
                    break
                s["want"] -= size
    return spark.createDataFrame([tuple(s.values()) for s in split.values()], schema)


def with_bins(rows: DataFrame, cuts: DataFrame, dims: list[str], how: str = "inner") -> DataFrame:
    """Adds the three histogram bins of each row. ``cuts`` has a row for each node, at most one for
    each shard, and is broadcast."""
    place = F.coalesce(*(F.when(F.col("dim") == d, F.col(d)) for d in dims))
    bins = [(place - F.col("low")) / F.col("width"), unit(F.col("text_hash")), unit(F.xxhash64("id"))]
    return rows.join(F.broadcast(cuts), "node", how).withColumns(
        {f"bin{k}": F.least(F.floor(x * BINS), F.lit(BINS - 1)).cast("int") for k, x in enumerate(bins)}
    )


def number_rows(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """Adds ``slot``, numbers from 0 without gaps in every group, counted in runs of bounded size."""
    runs = 1 + rows.count() // RUN
    dealt = rows.withColumn("run", F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(runs)).cast("int"))
    sizes = dealt.groupBy(group, "run").agg(F.count(id_col).alias("n"))
    before = F.sum("n").over(W.partitionBy(group).orderBy("run")) - F.col("n")
    inside = F.row_number().over(W.partitionBy(group, "run").orderBy(id_col))
    placed = dealt.withColumn("inside", inside).join(sizes.select(group, "run", before.alias("before")), [group, "run"])
    return placed.withColumn("slot", (F.col("before") + F.col("inside") - 1).cast("long")).drop("run", "inside", "before")


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 bytes of the text (none if null) plus 16; shards get nearly the same
    sum of it. ``slot`` numbers the rows of a shard from 0. ``dimensions`` are columns over
    ``text``, as numbers without nulls. Repeated rows are placed like any others, and other columns
    of ``docs`` are not read. With fewer documents than shards some shards stay empty.
    """
    text, dimensions = F.coalesce("text", F.lit("")), dimensions or text_dimensions()
    dims = list(dimensions)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), *(c.cast("double").alias(d) for d, c in dimensions.items()),
        F.lit(0).alias("node"),
    )
    rows = checkpointed(rows)
    ends = rows.agg(*(F.max(d) - F.min(d) for d in dims)).first()
    spread = {d: x or 0.0 for d, x in zip(dims, ends, strict=True)}
    # A node is named by the first of its shards.
    nodes = {0: shards}
    while any(leaves > 1 for leaves in nodes.values()):
        open_nodes = {n: k for n, k in nodes.items() if k > 1}
        inner = rows.filter(F.col("node").isin(*open_nodes))
        cuts = split_points(inner, open_nodes, dims, spread)
        halves = F.create_map(*(F.lit(x) for n, k in open_nodes.items() for x in (n, n + k // 2)))
        place, cut = F.struct("bin0", "bin1", "bin2"), F.struct("cut0", "cut1", "cut2")
        stays = F.col("dim").isNull() | (place < cut)
        moved = with_bins(rows, cuts, dims, "left").withColumn("node", F.when(stays, F.col("node")).otherwise(F.try_element_at(halves, "node")))
        rows = checkpointed(moved.select(rows.columns))
        nodes = {m: j for n, k in nodes.items() for m, j in ([(n, k // 2), (n + k // 2, k - k // 2)] if k > 1 else [(n, k)])}
    placed = number_rows(rows.withColumnRenamed("node", "shard"), "shard", "id")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_by_bytes(read_corpus(spark, tables_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
