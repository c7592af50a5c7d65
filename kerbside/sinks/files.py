"""File-system steps through Hadoop's FileSystem API, so they work on any cluster store.

Output is always written to a staging folder first and then moved into place with one rename,
so a reader never sees a half-written folder and a stopped run leaves only staging folders
(names starting with '_', which Spark's readers skip).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def listing_digest(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and modification times of what lies at ``path``: another one
    after new data has landed there."""
    fs, p = _fs(spark, path)
    entries = sorted(f"{s.getPath().getName()}|{s.getLen()}|{s.getModificationTime()}" for s in fs.listStatus(p))
    return hashlib.sha256("\n".join(entries).encode()).hexdigest()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; false if ``dst`` already exists (nothing is overwritten)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(parent: str, tag: str = "") -> str:
    return f"{parent.rstrip('/')}/_staging-{tag}{uuid.uuid4().hex[:12]}"


def single_part_file(spark: SparkSession, folder: str, suffix: str) -> str:
    """Path of the one data file Spark wrote into ``folder`` (after ``coalesce(1)``)."""
    names = [n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(suffix)]
    if len(names) != 1:
        raise RuntimeError(f"expected one {suffix} part file in {folder}, found {len(names)}")
    return f"{folder.rstrip('/')}/{names[0]}"
