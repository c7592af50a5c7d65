"""CSV output in the saved aggregate format, and reading a written file back line by line.

Format: header line, fields joined by commas, a field quoted only when it holds a comma, a
double quote or a line break (inner quotes doubled), empty strings and nulls written as
nothing, no white space trimmed or added, ISO dates, lines ending with a line feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.sinks import files

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (lists, records, maps) rendered as JSON text, which CSV cannot hold."""
    cols = []
    for f in df.schema.fields:
        simple = f.dataType.typeName() not in ("array", "struct", "map")
        cols.append(F.col(f"`{f.name}`") if simple else F.to_json(F.col(f"`{f.name}`")).alias(f.name))
    return df.select(*cols)


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write a CSV table (many part files) to ``path``, staged and moved in with one rename."""
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staged = files.staging_path(parent, "csv-")
    csv_ready(df).write.options(**CSV_OPTIONS).csv(staged)
    if files.exists(spark, path):
        aside = files.staging_path(parent, "old-")
        files.rename(spark, path, aside)
    if not files.rename(spark, staged, path):
        raise RuntimeError(f"could not publish {path}")


def write_single_csv(df: DataFrame, path: str, order: Sequence[str] = ()) -> str:
    """Write ``df`` as one CSV file at ``path`` (rows in ``order``), replacing an earlier file.

    One task sorts and writes all rows, since one file is asked for; this suits aggregates. The file
    is staged next to the target and renamed.
    """
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staged = files.staging_path(parent, "csv-")
    rows = csv_ready(df)
    if order:
        rows = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows.coalesce(1).write.options(**CSV_OPTIONS).csv(staged)
    part = files.single_part_file(spark, staged, ".csv")
    if files.exists(spark, path):
        aside = files.staging_path(parent, "old-")
        files.rename(spark, path, aside)
    if not files.rename(spark, part, path):
        raise RuntimeError(f"could not publish {path}")
    return path


def with_line_numbers(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Number rows 1.. in file order without a global window.

    Rows keep their order within a partition and partitions follow file offsets, so the
    number is the row's position in its partition plus the rows of all earlier partitions.
    The per-partition counts are one row per partition (a size fixed by the split count),
    so they are broadcast.
    """
    tagged = lines.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_pid", "_first", before.alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    line = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias(name)
    return numbered.select(line, *[F.col(f"`{c}`") for c in lines.columns])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file (split at line feeds only): line_no from 1, text."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "text")
    return with_line_numbers(lines)
