"""Filesystem helpers that go through Hadoop, so paths may be local, HDFS or object storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder holding at least one data file of a finished write."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    if fs.isFile(jpath):
        return True
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        inside = str(it.next().getPath())[len(str(fs.makeQualified(jpath))) :]
        if not any(part.startswith(("_", ".")) for part in inside.split("/")):
            return True
    return False


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (files and folders)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata such as a table key) through Hadoop."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.isFile(jpath))


def parent_and_name(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name
