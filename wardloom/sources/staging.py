"""Stage a delivery of gzip CSV files as typed Parquet tables.

A delivery contains ``<table>.csv.gz``, at the top level or in module directories. Each is a single file or a directory
of part files. Gzip is not splittable, so only part files are decompressed in parallel. Each file is therefore
decompressed once, and all downstream processing is distributed in either case.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
)

from wardloom.concurrency import run_concurrently
from wardloom.operators.small import create_local_dataframe
from wardloom.scratch import spool, spooled
from wardloom.sources import files
from wardloom.sources.catalog import COLUMNS, MODULES, get_module
from wardloom.sources.drafts import is_complete_table, replace_table
from wardloom.sources.reader import Sources
from wardloom.sources.type_inference import with_inferred_types

log = logging.getLogger(__name__)

# RFC 4180: quoted fields may span lines, quotes are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}

# Rebalancing cannot split a single map task's output (e.g. one gzip file), so each item is salted into this many buckets.
SALTS_PER_ITEM = 32

_LOAD_REPORT_SCHEMA = "table_name string, origin string, row_count bigint, patient_count bigint, null_cells bigint"


class LoadedTable(NamedTuple):
    """A source table and its origin: parquet, csv, or missing, in which case ``rows`` is None."""

    table: str
    origin: str
    rows: DataFrame | None = None


def delivery_path(csv_dir: str, table: str) -> str:
    return f"{csv_dir}/{get_module(table)}/{table}.csv.gz"


def find_delivery_file(spark: SparkSession, csv_dir: str, table: str) -> str | None:
    candidates = (delivery_path(csv_dir, table), f"{csv_dir}/{table}.csv.gz")
    return next((path for path in candidates if files.exists(spark, path)), None)


def list_delivered_tables(spark: SparkSession, csv_dir: str) -> list[str]:
    """List the catalog tables present in a delivery."""
    root_names = files.list_names(spark, csv_dir)
    names_by_module = {
        module: root_names + files.list_names(spark, f"{csv_dir}/{module}")
        for module in MODULES
    }
    return [
        table
        for module, tables in MODULES.items()
        for table in tables
        if f"{table}.csv.gz" in names_by_module[module]
    ]


def read_delivery(
    spark: SparkSession,
    csv_dir: str,
    table: str,
    declared_types: Mapping[str, str] | None = None,
    materialize: Callable[[DataFrame], DataFrame] = spool,
) -> DataFrame:
    """Read a delivered CSV table with typed columns. Malformed rows fail the read instead of becoming null.

    Columns are matched by header to ``declared_types``, which defaults to the catalog's types. The types of other
    columns are inferred from all their values. Inference takes two passes, so ``materialize`` first stores the rows,
    with those columns as strings, in a format that tasks can read in parallel.
    """
    path = find_delivery_file(spark, csv_dir, table)
    if path is None:
        raise FileNotFoundError(f"There is no {table}.csv.gz in {csv_dir}")
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        raise ValueError(f"{path} is empty; a delivered table has at least a header")
    header = next(csv.reader([first_line.value]))
    # With line separator auto-detection, the parser would also normalize line endings inside quoted fields.
    line_sep = "\r\n" if first_line.value.endswith("\r") else "\n"

    declared_types = (
        COLUMNS.get(table, {}) if declared_types is None else declared_types
    )
    reader = spark.read.options(
        **CSV_DIALECT,
        header=True,
        lineSep=line_sep,
        mode="FAILFAST",
        enforceSchema=False,
    )
    df = reader.schema(
        ", ".join(f"`{name}` {declared_types.get(name, 'string')}" for name in header)
    ).csv(path)
    undeclared_columns = [name for name in header if name not in declared_types]
    return (
        with_inferred_types(materialize(df), undeclared_columns)
        if undeclared_columns
        else df
    )


def write_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write a new directory in the delivery CSV dialect. Casting to string omits fractional seconds when they are zero."""
    string_df = df.selectExpr(
        *(f"nullif(string(`{name}`), '') AS `{name}`" for name in df.columns)
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    string_df.write.options(
        **CSV_DIALECT, **no_trim_options, header=True, compression=compression
    ).csv(folder)


def stage_table(
    spark: SparkSession,
    csv_dir: str,
    parquet_dir: str,
    table: str,
    overwrite: bool = False,
    declared_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage one table and read it back in full. Replacing a complete table, from any writer, requires ``overwrite``.

    Event tables are sorted by item within each file, so downstream item filters can skip most of the data.
    """
    sources = Sources(spark, parquet_dir)
    if _is_staged(sources, table) and not overwrite:
        raise FileExistsError(
            f"{sources.locate(table)} is already staged; set overwrite to replace it."
        )
    path = sources.locate(table) or f"{parquet_dir}/{table}.parquet"
    with ExitStack() as stack:
        df = read_delivery(
            spark,
            csv_dir,
            table,
            declared_types,
            lambda raw_df: stack.enter_context(spooled(raw_df)).rows,
        )
        replace_table(_cluster_by_item(df), path)
    log.info("Staged %s", table)
    return spark.read.schema(df.schema).parquet(path)


def read_or_stage(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    demand: Literal["parquet", "csv"] | None = None,
    max_concurrent: int = 8,
) -> list[LoadedTable]:
    """Load tables from a directory of mixed Parquet and CSV sources, staging the CSV tables for later runs.

    Parquet takes precedence and is never overwritten. A table in neither format is logged and returned as missing.
    If ``demand`` is set, every table is read in that format, and a table not available in it raises an error.
    """
    sources = Sources(spark, folder)

    def load_table(table: str) -> LoadedTable:
        available = {
            "parquet": _is_staged(sources, table),
            "csv": bool(find_delivery_file(spark, folder, table)),
        }
        if demand and not available[demand]:
            raise FileNotFoundError(
                f"Source table {table!r} is not in {folder} as {demand}"
            )
        if available["parquet"] and demand == "csv":
            return LoadedTable(table, "csv", read_delivery(spark, folder, table))
        if available["parquet"]:
            return LoadedTable(table, "parquet", sources.with_all_columns(table))
        if available["csv"]:
            return LoadedTable(table, "csv", stage_table(spark, folder, folder, table))
        log.warning("Source table %s is not in %s; going on without it", table, folder)
        return LoadedTable(table, "missing")

    return run_concurrently(spark, load_table, dict.fromkeys(tables), max_concurrent)


def summarize_loaded_tables(
    spark: SparkSession, loaded_tables: Sequence[LoadedTable]
) -> DataFrame:
    """Report each table's origin and, unless it is missing, its row, distinct patient and null cell counts."""

    def summarize_table(table: str, origin: str, df: DataFrame) -> DataFrame:
        patient_count = (
            count_distinct("subject_id") if "subject_id" in df.columns else lit(None)
        )
        return df.select(
            lit(table), lit(origin), count("*"), patient_count, _count_null_cells(df)
        )

    missing_tables = [
        (table, origin, None, None, None)
        for table, origin, df in loaded_tables
        if df is None
    ]
    summaries = (
        summarize_table(*entry) for entry in loaded_tables if entry.rows is not None
    )
    return reduce(
        DataFrame.union,
        summaries,
        create_local_dataframe(spark, missing_tables, _LOAD_REPORT_SCHEMA),
    )


def stage_tables(
    spark: SparkSession,
    csv_dir: str,
    parquet_dir: str,
    tables: Sequence[str] | None = None,
    overwrite: bool = False,
    max_concurrent: int = 8,
) -> DataFrame:
    """Stage the given tables, or all delivered tables by default. Safe to rerun after an interruption.

    Complete tables are skipped unless ``overwrite`` is set; those known to be partially written are restaged. Returns
    a lazy report of each table's ``action``, with ``row_count`` and ``null_cells`` computed from the staged data.
    """
    tables = (
        list_delivered_tables(spark, csv_dir)
        if tables is None
        else list(dict.fromkeys(tables))
    )
    modules = {table: get_module(table) for table in tables}
    if not tables:
        raise FileNotFoundError(f"There is nothing to stage in {csv_dir}")
    sources = Sources(spark, parquet_dir)

    def stage_if_needed(table: str) -> DataFrame:
        if _is_staged(sources, table) and not overwrite:
            log.info("Skipped %s, which is already staged", table)
            return _summarize_staged_table(
                sources.with_all_columns(table), table, modules[table], "skipped"
            )
        return _summarize_staged_table(
            stage_table(spark, csv_dir, parquet_dir, table, overwrite),
            table,
            modules[table],
            "staged",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, stage_if_needed, tables, max_concurrent),
    )


def _is_staged(sources: Sources, table: str) -> bool:
    path = sources.locate(table)
    return path is not None and is_complete_table(sources.spark, path)


def _cluster_by_item(df: DataFrame) -> DataFrame:
    sort_columns = [column for column in ("itemid", "hadm_id") if column in df.columns]
    if "itemid" not in sort_columns:
        rebalanced_df = df.hint("rebalance")
        return (
            rebalanced_df.sortWithinPartitions(*sort_columns)
            if sort_columns
            else rebalanced_df
        )
    salted_df = df.withColumn("_piece", _piece())
    return (
        salted_df.hint("rebalance", "itemid", "_piece")
        .drop("_piece")
        .sortWithinPartitions(*sort_columns)
    )


def _piece() -> Column:
    """Return a salt shared by runs of consecutive rows, which tend to be similar and only compress well together.

    Run length grows with the row index, so small files still get many runs and large files get long ones. Rows come
    directly from files, so the salt is deterministic across task retries. A hash would not spread duplicate rows.
    """
    row_index = monotonically_increasing_id() % (1 << 33)
    return ((floor(sqrt(row_index) / 4) + spark_partition_id()) % SALTS_PER_ITEM).cast(
        "int"
    )


def _count_null_cells(df: DataFrame) -> Column:
    column_exprs = (
        f"nanvl(`{name}`, NULL)" if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    )
    return F.expr(
        f"coalesce(sum({' + '.join(f'int({expr} IS NULL)' for expr in column_exprs)}), 0)"
    )


def _summarize_staged_table(
    df: DataFrame, table: str, module: str, action: str
) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"),
        lit(module).alias("module"),
        lit(action).alias("action"),
        count("*").alias("row_count"),
        _count_null_cells(df).alias("null_cells"),
    )
