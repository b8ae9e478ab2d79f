"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_entries_descending(
    spark: SparkSession, directory: str, glob: str
) -> Iterator[str]:
    """Iterate over entry names matching ``glob`` in descending order, fetching each lazily from the JVM."""
    fs, pattern = get_fs_and_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory) + f"/{glob}"
    )
    return (
        entry.getPath().getName() for entry in reversed(fs.globStatus(pattern) or ())
    )


def list_entries(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, path: str, content: bytes, temp_dir: str
) -> None:
    """Create a small file atomically by writing it to ``temp_dir`` and renaming it.

    Raises:
        FileExistsError: If ``path`` already exists. The existing file is left unchanged.
    """
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{temp_dir}/{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
