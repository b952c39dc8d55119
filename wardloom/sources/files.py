"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark creates this file at the end of a successful write.
SUCCESS_MARKER = "_SUCCESS"


class ParquetFooter(NamedTuple):
    columns: list[str]
    row_count: int


def _jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first_qualified, second_qualified = (
        fs.makeQualified(path)
        for fs, path in (
            _resolve_hadoop_path(spark, first),
            _resolve_hadoop_path(spark, second),
        )
    )
    return first_qualified.equals(second_qualified)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_data(name: str) -> bool:
    """Return whether readers treat a file or directory with this name as table data."""
    return not name.startswith(("_", "."))


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in milliseconds (file system clock), or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file or table is overwritten or appended to.

    Uses a data file's modification time because object stores have no stable directory timestamps.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sample_file = first_data_file(spark, path)
    mtime_suffix = (
        f", {posixpath.basename(sample_file)} written at {get_modification_time(spark, sample_file)}"
        if sample_file
        else ""
    )
    return f"{fs.makeQualified(hadoop_path).toString()}: {size_of(spark, path)} bytes{mtime_suffix}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. No-op if the source is missing or the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(source_path) and not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a path recursively. Use only on paths created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def first_data_file(spark: SparkSession, table_path: str) -> str | None:
    """Return an arbitrary data file of a table, which may be a single file or a directory of any depth."""
    fs, hadoop_path = _resolve_hadoop_path(spark, table_path)
    if fs.isFile(hadoop_path):
        return table_path
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if is_data(name) and (
            data_file := first_data_file(spark, f"{table_path}/{name}")
        ):
            return data_file
    return None


def read_footer(spark: SparkSession, file: str) -> ParquetFooter:
    """Read the column names and row count from a Parquet footer without starting a Spark job."""
    input_file = _jvm_class(spark, "parquet.hadoop.util.HadoopInputFile").fromPath(
        _resolve_hadoop_path(spark, file)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(
        _jvm_class(spark, "parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        row_count = reader.getRecordCount()
    return ParquetFooter(
        [schema.getFieldName(index) for index in range(schema.getFieldCount())],
        row_count,
    )
