"""Find Parquet files that are missing required columns, which Spark would silently read as null.

Spark's schema merging only shows that a column exists in at least one file. This module checks every footer against
the required columns, on the executors unless there are only a few files. No row data is read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from wardloom.concurrency import run_concurrently
from wardloom.operators.small import create_local_dataframe
from wardloom.sources import files

# Reading this many footers on the driver is faster than starting a Spark job.
MAX_CONCURRENT_FOOTER_READS = 32


class MissingColumns(NamedTuple):
    file: str
    columns: list[str]


def find_missing_columns(
    df: DataFrame, required_columns: Collection[str]
) -> Iterator[MissingColumns]:
    """Yield each input file of ``df`` that lacks any of ``required_columns``, along with the missing columns.

    ``required_columns`` must be lowercase; file columns may use any case. Partition columns count as present.
    """
    spark, uris = df.sparkSession, df.inputFiles()

    def check_file(uri: str) -> MissingColumns:
        partition_columns = [
            folder.partition("=")[0] for folder in uri.split("/")[:-1] if "=" in folder
        ]
        present_columns = {
            name.lower()
            for name in [
                *partition_columns,
                *files.read_footer(spark, unquote(uri)).columns,
            ]
        }
        return MissingColumns(
            unquote(uri),
            [name for name in required_columns if name not in present_columns],
        )

    unverified_uris = (
        uris
        if len(uris) <= MAX_CONCURRENT_FOOTER_READS
        else _find_unverified_files(spark, uris, required_columns)
    )
    for batch in batched(unverified_uris, MAX_CONCURRENT_FOOTER_READS):
        results = (
            run_concurrently(spark, check_file, batch, MAX_CONCURRENT_FOOTER_READS)
            if len(batch) > 1
            else map(check_file, batch)
        )
        yield from (result for result in results if result.columns)


def _find_unverified_files(
    spark: SparkSession, uris: list[str], required_columns: Collection[str]
) -> Iterator[str]:
    """Return the files in which the executors could not confirm all required columns.

    Executors read with Arrow, which may lack Spark's file system support or credentials. Files they cannot read
    are also returned for the caller to check.
    """
    required_names = set(required_columns)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def filter_unverified(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unverified_mask = [True] * batch.num_rows
            for index, uri in enumerate(batch["uri"].to_pylist()):
                try:
                    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                    present_columns = {
                        name.lower()
                        for name in pq.read_schema(path, filesystem=fs).names
                    }
                except (OSError, pa.ArrowException):
                    break
                unverified_mask[index] = any(
                    f"/{name}=" not in uri.lower()
                    for name in required_names - present_columns
                )
            yield batch.filter(pa.array(unverified_mask, pa.bool_()))

    uris_df = create_local_dataframe(spark, zip(uris), "uri string")
    return (
        uri
        for (uri,) in uris_df.mapInArrow(filter_unverified, uris_df.schema).collect()
    )
