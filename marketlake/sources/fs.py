"""Small file-system operations done on the driver through Hadoop's FileSystem.

Only metadata calls live here (exists, list, rename, tiny marker files); data
always moves through Spark jobs.  Any URI Hadoop understands works: local
paths, HDFS, or an object store with its connector on the classpath.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def status(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(size, modification time) of a file, or None when it is absent."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return int(st.getLen()), int(st.getModificationTime())


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                  if not dirs_only or s.isDirectory())


def stamp(spark: SparkSession, folder: str, deep: bool = False) -> str:
    """A digest of the names, sizes and modification times of what ``folder`` holds.

    It changes when a file is replaced in place.  One listing call is made per
    folder; ``deep`` includes all folders below.
    """
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return ""
    jvm = spark.sparkContext._jvm
    listing = jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(p))
    facts = [(name, size or "dir", changed) for name, size, changed in re.findall(
        r"path=([^;]+);.*?(?:length=(\d+);.*?)?modification_time=(\d+)", listing)]
    below = [stamp(spark, name, deep) for name, size, _ in sorted(facts) if deep and size == "dir"]
    return hashlib.sha1(repr((sorted(facts), below)).encode()).hexdigest()[:16]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see all of it or nothing.

    The text goes to a hidden sibling first and is renamed into place; a
    rename never replaces an existing file.
    """
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}: it exists already")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write (or replace) a small binary file."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (adds file: or hdfs: and the authority)."""
    fs, p = _jvm_path(spark, path)
    return str(fs.makeQualified(p).toString())
