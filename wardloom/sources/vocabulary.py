"""Lookups built from the curated mapping sheets and the item dictionary."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardloom.functions.columns import sql_in_list
from wardloom.operators.compare import row_hash
from wardloom.operators.duplicates import keep_first
from wardloom.operators.lookup import MAX_INLINE_ROWS, InlineLookup, JoinLookup, Lookup
from wardloom.operators.small import collect_if_small, create_local_dataframe
from wardloom.sources import files

# Single-dose view of the medications sheet. It includes drugs that should be mapped, but not as infusions.
SINGLE_DOSE_SHEET = "medications as single doses"

# Sheets keyed by item id. All others are keyed by source name.
ITEM_SHEETS = (
    "vitals",
    "labs",
    "medications",
    SINGLE_DOSE_SHEET,
    "respiratory",
    "dialysis",
)

# Mapping columns exposed to table builds.
LOOKUP_COLUMNS = ("sheet", "lookup_key", "source_name", "category", "detail")

# Curator decisions. Lab tests must be explicitly accepted; all other rows are included unless rejected.
ACCEPTED_LAB_DECISIONS = ("TO MAP, AS IS", "TO MAP, CONVERT UOM", "UNSURE")
REJECTING_DECISIONS = (
    "NO MAPPING",
    "UNSURE",
    "MAPPED ELSEWHERE",
    "ALREADY MAPPED",
    "NOT AVAILABLE",
    "TO MAP, ELSEWHERE",
)

# The devices sheet also lists ventilator brands, which are not oxygen devices.
VENTILATOR_BRAND_ITEM = 223848

# Real dictionaries have a few thousand rows. Tables above this limit are not collected to the driver.
MAX_LOCAL_ROWS = 20_000

_IS_ACCEPTED = f"""
    CASE
        WHEN sheet = 'labs' THEN decision IN {sql_in_list(ACCEPTED_LAB_DECISIONS)}
        WHEN sheet = '{SINGLE_DOSE_SHEET}' AND decision IN ('TO MAP, ELSEWHERE', 'SPECIAL CASE') THEN true
        WHEN decision IN {sql_in_list(REJECTING_DECISIONS)} THEN false
        WHEN decision = 'SPECIAL CASE' THEN sheet = 'medications'
        ELSE NOT (sheet = 'devices' AND itemid <=> {VENTILATOR_BRAND_ITEM})
    END
"""


def filter_accepted_mappings(mappings_df: DataFrame) -> DataFrame:
    """Return the curator-accepted mappings that have a non-null key. Keys are not deduplicated."""
    return (
        mappings_df.filter(_IS_ACCEPTED)
        .selectExpr(
            "sheet",
            f"if(sheet IN {sql_in_list(ITEM_SHEETS)}, string(itemid), source_name) AS lookup_key",
            "line_no",
            "itemid",
            "source_name",
            "nullif(category, 'NO MAPPING') AS category",
            "detail",
            "decision",
        )
        .filter("lookup_key IS NOT NULL")
    )


def get_effective_mappings(mappings_df: DataFrame) -> DataFrame:
    """Return the last accepted row per sheet and key, since curators correct a sheet by appending to it."""
    return _keep_latest_mappings(filter_accepted_mappings(mappings_df))


def _keep_latest_mappings(accepted_df: DataFrame) -> DataFrame:
    return keep_first(accepted_df, ["sheet", "lookup_key"], [-col("line_no")])


def read_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookups written by :meth:`Vocabulary.save_lookups`."""
    return spark.read.schema(
        ", ".join(f"{name} string" for name in LOOKUP_COLUMNS)
    ).json(folder)


class Vocabulary:
    """Provides lookups over the mapping sheets and the item dictionary.

    Each table is loaded lazily. If it has at most ``max_local_rows``, it is collected once and reused
    for every lookup a job requests. Larger tables stay distributed and are joined.
    """

    def __init__(
        self,
        read_mapping_rows: Callable[[], DataFrame],
        read_dictionary: Callable[[], DataFrame],
        max_local_rows: int = MAX_LOCAL_ROWS,
    ):
        self._read_mapping_rows = read_mapping_rows
        self._read_dictionary = read_dictionary
        self._max_local_rows = max_local_rows
        self.focus: Mapping[str, Collection[str]] = {}

    def only(self, **categories: Collection[str]) -> Vocabulary:
        """Return a copy of this vocabulary with the named sheets filtered to the given categories."""
        filtered = copy(self)
        filtered.focus = {**self.focus, **categories}
        return filtered

    def sheet(self, name: str) -> Lookup:
        """Return a lookup from a sheet's item ids or source names to ``source_name``, ``category`` and ``detail``."""
        key = "itemid" if name in ITEM_SHEETS else "source_name"
        if self._local_mappings is not None:
            latest_entries = self._local_entries([name])
            entries = [
                row
                for row in latest_entries
                if name not in self.focus or row.category in self.focus[name]
            ]
            if len(entries) <= MAX_INLINE_ROWS:
                return InlineLookup(entries, self._accepted.schema, key)
        return JoinLookup(self.sheet_table(name), key)

    def sheet_table(self, name: str) -> DataFrame:
        """Return a sheet's effective mappings."""
        entries = self._entries([name]).drop("digest")
        return (
            entries.filter(col("category").isin(*self.focus[name]))
            if name in self.focus
            else entries
        )

    def lookups(self, sheets: Collection[str]) -> DataFrame:
        """Return the :data:`LOOKUP_COLUMNS` of all effective mappings in the given sheets."""
        return self._entries(sheets).select(*LOOKUP_COLUMNS)

    def digest(self, sheets: Collection[str]) -> str:
        """Return a checksum of the :meth:`lookups`, ignoring notes, line numbers and rejected or superseded rows."""
        if sheets and self._local_mappings is None:
            hash_sum = (
                self._entries(sheets)
                .agg(F.sum(col("digest").cast("decimal(38,0)")))
                .first()[0]
                or 0
            )
        else:
            hash_sum = sum(row.digest for row in self._local_entries(sheets))
        return f"{int(hash_sum) % 2**64:016x}"

    def save_lookups(self, sheets: Collection[str], folder: str) -> None:
        """Write the :meth:`lookups` to a directory as JSON Lines. Mappings already on the driver need no Spark job."""
        if self._local_mappings is None:
            self.lookups(sheets).write.json(folder)
        else:
            lines = (
                json.dumps({name: row[name] for name in LOOKUP_COLUMNS})
                for row in self._local_entries(sheets)
            )
            files.write_text(
                self._accepted.sparkSession, f"{folder}/entries.json", "\n".join(lines)
            )

    def items_of(
        self, event_table: str, *item_filters: Collection[int] | Lookup
    ) -> Lookup:
        """Return a lookup of the dictionary entries for items linked to an event table.

        ``item_filters`` optionally lists the items needed. It only limits the lookup's size; other items may remain.
        """

        def is_requested(itemid: int) -> bool:
            matches = (
                (
                    items.may_contain(itemid)
                    if isinstance(items, Lookup)
                    else itemid in items
                )
                for items in item_filters
            )
            return not item_filters or any(matches)

        if self._local_items is not None:
            entries = [
                row
                for row in self._local_items
                if row.linksto == event_table and is_requested(row.itemid)
            ]
            if len(entries) <= MAX_INLINE_ROWS:
                return InlineLookup(entries, self._items.schema, "itemid")
            return JoinLookup(
                create_local_dataframe(
                    self._items.sparkSession, entries, self._items.schema
                ),
                "itemid",
            )
        return JoinLookup(self._items.filter(col("linksto") == event_table), "itemid")

    def _entries(self, sheets: Collection[str]) -> DataFrame:
        return _keep_latest_mappings(
            self._accepted.filter(col("sheet").isin(list(sheets)))
        )

    def _local_entries(self, sheets: Collection[str]) -> Collection[Row]:
        rows = [
            row
            for sheet in sheets
            for row in self._local_mappings
            if row.sheet == sheet
        ]
        return {
            (row.sheet, row.lookup_key): row
            for row in sorted(rows, key=lambda row: row.line_no)
        }.values()

    @cached_property
    def _accepted(self) -> DataFrame:
        exploded_sheets = expr(
            f"explode(if(sheet = 'medications', array(sheet, '{SINGLE_DOSE_SHEET}'), array(sheet)))"
        )
        accepted_df = filter_accepted_mappings(
            self._read_mapping_rows().withColumn("sheet", exploded_sheets)
        )
        return accepted_df.withColumn("digest", row_hash(LOOKUP_COLUMNS))

    @cached_property
    def _items(self) -> DataFrame:
        return self._read_dictionary().select(
            "itemid", "linksto", "label", "abbreviation", "param_type"
        )

    @cached_property
    def _local_mappings(self) -> list[Row] | None:
        return collect_if_small(self._accepted, self._max_local_rows)

    @cached_property
    def _local_items(self) -> list[Row] | None:
        return collect_if_small(self._items, self._max_local_rows)
