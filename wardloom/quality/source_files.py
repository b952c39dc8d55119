"""File-level audits of the source tables, for locating individual bad exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from wardloom.operators.reshape import unpivot_long
from wardloom.operators.small import create_local_dataframe
from wardloom.sources.catalog import COLUMNS
from wardloom.sources.footers import find_missing_columns
from wardloom.sources.reader import Sources


def source_file_audit(
    spark: SparkSession, source: str | Sources, tables: Sequence[str] | None = None
) -> DataFrame:
    """Report the row count, null count and status (missing, empty or filled) per source file and declared column.

    Other jobs fail on the first file with a missing column. This audit lists all such files, as well as those where
    the column is entirely null. Files with no rows are omitted. ``tables`` defaults to all declared tables that exist.
    """
    sources = Sources.of(spark, source)
    tables = (
        [table for table in COLUMNS if table in sources] if tables is None else tables
    )
    if not tables:
        raise FileNotFoundError("There is no source table to audit.")
    return reduce(DataFrame.union, (_audit_table(sources, table) for table in tables))


def _audit_table(sources: Sources, table: str) -> DataFrame:
    df = sources.unchecked(table)
    columns = list(COLUMNS[table])
    null_counts = (count_if(isnull(name)).alias(name) for name in columns)
    counts = df.groupBy("_metadata.file_path").agg(
        count("*").alias("row_count"), *null_counts
    )
    missing = [
        (entry.file, name, "missing")
        for entry in find_missing_columns(df, columns)
        for name in entry.columns
    ]
    missing_df = create_local_dataframe(
        sources.spark, missing, "file string, column_name string, status string"
    )
    # Spark reports file paths as encoded URIs and omits the "//" when there is no host, so normalize before joining.
    file_path = expr(
        "regexp_replace(url_decode(replace(file_path, '+', '%2B')), '^([^/]+):/(?!/)', '$1:///')"
    )
    return (
        unpivot_long(
            counts.withColumn("file", file_path),
            ["file", "row_count"],
            columns,
            "column_name",
            "null_count",
        )
        .join(missing_df, ["file", "column_name"], "left")
        .select(
            lit(table).alias("table_name"),
            "file",
            "column_name",
            expr(
                "coalesce(status, if(null_count = row_count, 'empty', 'filled')) AS status"
            ),
            "row_count",
            "null_count",
        )
    )
