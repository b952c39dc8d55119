"""Access to the source tables of one hospital."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from copy import copy
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardloom.functions.clock import US_EASTERN, LocalClock
from wardloom.sources import files
from wardloom.sources.catalog import (
    COLUMNS,
    DOSE_TIERS_TABLE,
    MAPPING_TABLE,
    OPTIONAL_COLUMNS,
    get_module,
    get_schema_ddl,
)
from wardloom.sources.drafts import is_complete_table
from wardloom.sources.footers import find_missing_columns
from wardloom.sources.vocabulary import MAX_LOCAL_ROWS, Vocabulary

DICTIONARY_TABLES = ("d_items", "d_labitems")


class Sources:
    """Reader for the Parquet source tables under ``folder``, stored either flat or in module subdirectories.

    ``sources["chartevents"]`` reads a table with its declared schema. Files are listed once, on first access,
    and the read fails if any file is missing a required column. ``paths`` overrides individual table locations.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        paths: Mapping[str, str] | None = None,
        clock: LocalClock = US_EASTERN,
        max_local_vocabulary: int = MAX_LOCAL_ROWS,
    ):
        self.spark = spark
        self.clock = clock
        self._folder = folder
        self._paths = paths or {}
        self._tables: dict[str, DataFrame] = {}
        self._given: frozenset[str] = frozenset()
        self._max_local_vocabulary = max_local_vocabulary
        self.vocabulary = self._open_vocabulary()

    @classmethod
    def of(cls, spark: SparkSession, source: str | Sources) -> Sources:
        """Return ``source`` if it is already a ``Sources``; otherwise open that directory with default settings."""
        return source if isinstance(source, Sources) else cls(spark, str(source))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def __contains__(self, table: str) -> bool:
        return table in self._tables or self.locate(table) is not None

    @property
    def dictionary(self) -> DataFrame:
        """The full item dictionary: ``d_items`` plus any lab items found only in ``d_labitems``."""
        items_df = self["d_items"]
        if "d_labitems" not in self:
            return items_df
        lab_items_df = (
            self["d_labitems"]
            .join(items_df, "itemid", "left_anti")
            .withColumn("linksto", lit("labevents"))
        )
        return items_df.unionByName(lab_items_df, allowMissingColumns=True)

    def locate(self, table: str) -> str | None:
        """Return the table's path, or ``None`` if it does not exist."""
        return next(
            (
                path
                for path in self._candidates(table)
                if files.exists(self.spark, path)
            ),
            None,
        )

    def origin(self, table: str) -> list[str]:
        """Return fingerprints that identify the table's input paths and change when their files change."""
        if table in self._given:
            paths = sorted(map(unquote, self[table].inputFiles()))
        else:
            paths = filter(None, [self.locate(table)])
        return [files.fingerprint(self.spark, path) for path in paths]

    def unchecked(self, table: str) -> DataFrame:
        """Read a table with its declared schema, without validating columns. Those missing from a file are null."""
        return replace_nan_with_null(
            self.spark.read.schema(get_schema_ddl(table)).parquet(
                self._whole_path(table)
            ),
            table,
        )

    def with_all_columns(self, table: str) -> DataFrame:
        """Read a table with its stored schema, including undeclared columns."""
        return self.spark.read.parquet(self._whole_path(table))

    def with_clock(self, clock: LocalClock) -> Sources:
        derived = copy(self)
        derived.clock = clock
        return derived

    def with_frames(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by batch or streaming DataFrames."""
        derived = copy(self)
        derived._tables = {**self._tables, **overrides}
        derived._given = self._given.union(overrides)
        if overrides.keys() & {MAPPING_TABLE, *DICTIONARY_TABLES}:
            derived.vocabulary = derived._open_vocabulary().only(
                **self.vocabulary.focus
            )
        return derived

    def only(self, **categories: Collection[str]) -> Sources:
        """Return a copy with mapping sheets filtered to the given categories, e.g. ``only(labs=["lactate"])``.

        Builders then scan only the items the caller needs, which filtering their output cannot achieve.
        """
        derived = copy(self)
        derived.vocabulary = self.vocabulary.only(**categories)
        return derived

    def _open_vocabulary(self) -> Vocabulary:
        return Vocabulary(
            lambda: self[MAPPING_TABLE],
            lambda: self.dictionary,
            self._max_local_vocabulary,
        )

    def _read(self, table: str) -> DataFrame:
        return (
            require_columns(self.unchecked(table), table)
            if table in COLUMNS
            else self.with_all_columns(table)
        )

    def _whole_path(self, table: str) -> str:
        path = self.locate(table)
        if path is None:
            raise FileNotFoundError(
                f"Source table {table!r} is not at any of {self._candidates(table)}"
            )
        if not is_complete_table(self.spark, path):
            raise FileNotFoundError(
                f"Source table {table!r} at {path} is only half written; stage it again"
            )
        return path

    def _candidates(self, table: str) -> list[str]:
        subfolders = (
            [""]
            if table in (MAPPING_TABLE, DOSE_TIERS_TABLE)
            else ["", f"/{get_module(table)}"]
        )
        if table in self._paths:
            return [self._paths[table]]
        return [
            f"{self._folder}{subfolder}/{table}.parquet"
            for subfolder in subfolders
            if self._folder
        ]


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any input file is missing a required column of ``table``."""
    required_columns = [
        name for name in COLUMNS[table] if name not in OPTIONAL_COLUMNS.get(table, ())
    ]
    if missing := next(find_missing_columns(df, required_columns), None):
        raise ValueError(
            f"Source table {table!r} at {missing.file} lacks the columns {missing.columns}"
        )
    return df


def replace_nan_with_null(df: DataFrame, table: str) -> DataFrame:
    """Replace NaN with null. Sources use NaN for missing values, but Spark orders it above every other number."""
    double_columns = [
        name for name, data_type in COLUMNS[table].items() if data_type == "double"
    ]
    return (
        df.withColumns({name: expr(f"nanvl({name}, NULL)") for name in double_columns})
        if double_columns
        else df
    )
