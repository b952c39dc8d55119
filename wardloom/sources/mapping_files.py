"""Load the curators' mapping spreadsheets from CSV exports.

The files are maintained by hand: they contain multiline cells, duplicate headers, side tables and footers,
and later rows override earlier ones. No cleanup is done here, and row order is preserved.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    url_decode,
    when,
)

from wardloom.functions.text import recode

FIELDS = ("itemid", "source_name", "category", "detail", "decision", "note")

# Parse with regexes: Spark's CSV reader needs the same column count in all files and rewrites line endings in cells.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+")?+[^,\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


@dataclass(frozen=True)
class SheetLayout:
    """File name and per-field header overrides for a sheet that is not ``<sheet>.csv`` with the standard headers."""

    file: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)


def read_mapping_sheets(
    spark: SparkSession, folder: str, layouts: Mapping[str, SheetLayout] | None = None
) -> DataFrame:
    """Read every CSV file in ``folder`` into one row per record, with ``sheet``, ``row_in_sheet`` and ``FIELDS``.

    Fields are matched by header, regardless of column count. Duplicate headers resolve to the first occurrence,
    and missing headers yield null.
    """
    layouts = layouts or {}
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    sheet_by_file = {
        layout.file: sheet for sheet, layout in layouts.items() if layout.file
    }
    content = regexp_replace("value", "\\A\ufeff", "")
    records_df = (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
        .select(
            _recode_with_default(
                file_name, sheet_by_file, regexp_replace(file_name, r"\.csv$", "")
            ).alias("sheet"),
            _split_csv_record(regexp_extract(content, _CSV_RECORD_PATTERN, 0)).alias(
                "header"
            ),
            regexp_extract_all(content, lit(_CSV_RECORD_PATTERN), 0).alias("records"),
        )
        .select(
            "sheet", "header", posexplode("records").alias("row_in_sheet", "record")
        )
        .filter("row_in_sheet > 0")
        .withColumns(
            {
                "row_in_sheet": col("row_in_sheet").cast("bigint"),
                "cells": _split_csv_record(col("record")),
            }
        )
    )
    sheets_df = records_df.select(
        "sheet",
        "row_in_sheet",
        *[_get_field(name, layouts).alias(name) for name in FIELDS],
    )
    # Spreadsheets export ID columns with missing values as floats, and footer rows add free text to them.
    return sheets_df.withColumn(
        "itemid", regexp_replace("itemid", r"\.0+$", "").try_cast("bigint")
    )


def to_mapping_rows(sheets_df: DataFrame) -> DataFrame:
    """Convert loaded sheets to the mapping table schema. Line numbers are only compared within a sheet."""
    return sheets_df.selectExpr("row_in_sheet AS line_no", "sheet", *FIELDS)


def _split_csv_record(record: Column) -> Column:
    def unquote_cell(cell: Column) -> Column:
        unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    return transform(
        regexp_extract_all(
            concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
        ),
        unquote_cell,
    )


def _get_field(name: str, layouts: Mapping[str, SheetLayout]) -> Column:
    header_overrides = {
        sheet: layout.headers[name]
        for sheet, layout in layouts.items()
        if name in layout.headers
    }
    position = array_position(
        "header", _recode_with_default(col("sheet"), header_overrides, lit(name))
    )
    return nullif(get("cells", position.cast("int") - 1), lit(""))


def _recode_with_default(
    column: Column, mapping: Mapping[str, str], default: Column
) -> Column:
    return coalesce(recode(column, mapping), default) if mapping else default
