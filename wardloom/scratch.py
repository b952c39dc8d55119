"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardloom.sources import files

# Reads split on row group boundaries, so small row groups let many tasks read one task's output.
_SPOOL_ROW_GROUP_BYTES = 16 << 20


class Spool(NamedTuple):
    rows: DataFrame
    folder: str


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wardloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to avoid recomputation in plans that read them several times."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    Compared with :func:`checkpoint`, the output is smaller, supports column pruning, and is split into new
    partitions on read.
    """
    folder = folder or new_scratch_path(rows.sparkSession, "spool")
    rows.write.option("parquet.block.size", _SPOOL_ROW_GROUP_BYTES).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[Spool]:
    """Materialize ``rows`` with :func:`spool` and delete the files on exit."""
    folder = new_scratch_path(rows.sparkSession, "spool")
    try:
        yield Spool(spool(rows, folder), folder)
    finally:
        files.remove(rows.sparkSession, folder)
