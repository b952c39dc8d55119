"""A plain Parquet table that supports full overwrites, reads by key and upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardloom.operators.key_ranges import KeyRanges, supports_range_pruning
from wardloom.operators.key_sets import KeySet
from wardloom.scratch import spooled
from wardloom.sources import files
from wardloom.sources.clustering import (
    TARGET_FILE_BYTES,
    FileBounds,
    estimate_file_count,
    range_partition_by_keys,
    with_file_positions,
)
from wardloom.sources.drafts import (
    PendingWrite,
    drafting,
    recover_commit,
    is_complete_table,
    get_pre_commit_files,
)

_METADATA_FILE = "_record.json"
_BOUNDS_FILE = "_bounds.json"


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``, always stored as a standard Parquet directory that any tool can read.

    A small JSON file of provenance metadata is stored and committed together with the data files. A failed write
    leaves the table unchanged. DataFrames read before a write must be read again after it.

    A clustered table has files of up to about ``file_bytes``, each covering one key range, and an index of those
    ranges. Reads and upserts by key then open only the files whose range contains a requested key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_bytes: int = TARGET_FILE_BYTES
    _own_files: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching ``keys`` with null-safe equality. ``keys`` is evaluated several times."""
        if keys is not None:
            return KeySet.of(keys).keep(self._near(keys))
        return (
            self._load(self.path)
            if is_complete_table(self.spark, self.path)
            else self._load(*self._data_files().values())
        )

    def record(self) -> dict:
        """Return the most recently committed metadata."""
        return json.loads(self._read_note(_METADATA_FILE) or "{}")

    def recover(self) -> None:
        """Complete a commit that was interrupted while swapping files. Raises if the table does not exist."""
        recover_commit(self.spark, self.path)
        self._require_whole()

    def create_if_missing(self) -> None:
        """Create an empty table if none exists, leaving other directory contents untouched."""
        recover_commit(self.spark, self.path)
        if not is_complete_table(self.spark, self.path):
            files.write_text(self.spark, f"{self.path}/{files.SUCCESS_MARKER}", "")

    def write(
        self,
        df: DataFrame,
        build_metadata: Callable[[str], Mapping] | None = None,
        cluster_by: Sequence[str] = (),
    ) -> StoredTable:
        """Overwrite the table and return a handle to where the previous version, if any, was moved.

        ``build_metadata`` is called after the rows are written, so it can describe the write. It receives the new
        table's directory and may add hidden files to it. ``df`` is evaluated once. If the output exceeds
        ``file_bytes``, it is range-partitioned into files by ``cluster_by``.
        """
        with drafting(self.spark, self.path) as unsorted_write, drafting(
            self.spark, self.path
        ) as clustered_write:
            df.select(*self.schema.names).write.parquet(unsorted_write.folder)
            pending, size_bytes = unsorted_write, files.size_of(
                self.spark, unsorted_write.folder
            )
            if cluster_by and size_bytes > self.file_bytes:
                pending, positioned_df = clustered_write, with_file_positions(
                    self._load(unsorted_write.folder)
                )
                bounds = self._write_clustered(
                    pending, positioned_df, cluster_by, [unsorted_write.folder]
                )
                files.write_text(
                    self.spark, f"{pending.folder}/{_BOUNDS_FILE}", bounds.to_json()
                )
            metadata = build_metadata(pending.folder) if build_metadata else {}
            files.write_text(
                self.spark,
                f"{pending.folder}/{_METADATA_FILE}",
                json.dumps(metadata, indent=2),
            )
            pending.replace_table()
        return StoredTable(self.spark, pending.replaced_folder, self.schema)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame | Sequence[str],
        metadata: Mapping | None = None,
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``. The operation is idempotent.

        ``keys`` is a DataFrame as in :meth:`read`, or the key column names of ``df``. ``df`` is evaluated once. Only
        files containing a matching key are rewritten, and the output is clustered even if those files were not.
        """
        self.recover()
        with spooled(df.select(*self.schema.names)) as updates, drafting(
            self.spark, self.path
        ) as pending:
            keys = keys if isinstance(keys, DataFrame) else updates.rows.select(*keys)
            key_set = KeySet.of(keys)
            stored_keys = self._near(keys).select(*keys.columns, "_metadata.file_name")
            matched_files_df = key_set.keep(stored_keys).select("file_name").distinct()
            old_files = {
                name: f"{self.path}/{name}" for (name,) in matched_files_df.collect()
            }

            unchanged_df = key_set.drop(
                with_file_positions(self._load(*old_files.values()))
            )
            merged_df = with_file_positions(updates.rows).union(unchanged_df)
            bounds = self._write_clustered(
                pending, merged_df, keys.columns, [updates.folder, *old_files.values()]
            )
            bounds = bounds.inheriting(
                self._bounds(), self._data_files().keys() - old_files.keys()
            )
            self._exchange(pending, old_files, metadata, bounds)

    def append(self, df: DataFrame, metadata: Mapping) -> None:
        """Append rows without reading existing data. A restarted caller can use ``metadata`` to detect the commit."""
        self.recover()
        with drafting(self.spark, self.path) as pending:
            df.select(*self.schema.names).hint("rebalance").write.parquet(
                pending.folder
            )
            self._exchange(pending, [], metadata)

    def _near(self, keys: DataFrame) -> DataFrame:
        """Read the rows within the ranges of the first key column, pruning files that do not overlap those ranges."""
        column = keys.columns[0]
        paths = self._data_files()
        if (
            not supports_range_pruning(keys, column)
            or keys.schema[column].dataType != self.schema[column].dataType
        ):
            return self._load(*paths.values())
        ranges = KeyRanges.covering(keys, column)
        bounds = self._bounds()
        candidate_paths = [
            path
            for name, path in paths.items()
            if bounds.may_hold(name, column, ranges)
        ]
        return self._load(*candidate_paths).filter(ranges.scan_filter(column))

    def _write_clustered(
        self,
        pending: PendingWrite,
        df: DataFrame,
        keys: Sequence[str],
        source_paths: list[str],
    ) -> FileBounds:
        """Write ``df``, some or all of the rows in ``source_paths``, clustered by ``keys`` and return the file bounds."""
        size_bytes = sum(files.size_of(self.spark, path) for path in source_paths)
        range_partition_by_keys(
            df,
            keys,
            estimate_file_count(self._load(*source_paths), size_bytes, self.file_bytes),
        ).write.parquet(pending.folder)
        return FileBounds.measure(self._load(pending.folder), keys[0])

    def _exchange(
        self,
        pending: PendingWrite,
        old_files: Collection[str],
        metadata: Mapping | None,
        bounds: FileBounds | None = None,
    ) -> None:
        new_files = list(
            filter(files.is_data, files.list_names(self.spark, pending.folder))
        )
        # Spark writes one file even for an empty DataFrame, so an idle stream would accumulate empty files.
        if (
            len(new_files) == 1
            and not files.read_footer(
                self.spark, f"{pending.folder}/{new_files[0]}"
            ).row_count
        ):
            new_files = []
        sidecars = (
            {} if metadata is None else {_METADATA_FILE: json.dumps(metadata, indent=2)}
        )
        sidecars |= {} if bounds is None else {_BOUNDS_FILE: bounds.to_json()}
        for name, text in sidecars.items():
            files.write_text(self.spark, f"{pending.folder}/{name}", text)
        replaced_files = [
            *old_files,
            *(
                name
                for name in sidecars
                if files.exists(self.spark, f"{self.path}/{name}")
            ),
        ]
        pending.replace_files(replaced_files, [*new_files, *sidecars])
        self._discard_own(pending, replaced_files)
        self._own_files.update(new_files, sidecars)

    def _discard_own(self, pending: PendingWrite, replaced_files: list[str]) -> None:
        """Delete replaced files that this instance wrote. They need no backup and would accumulate in a stream."""
        owned_files = self._own_files.intersection(replaced_files)
        if len(owned_files) == len(replaced_files):
            files.remove(self.spark, pending.replaced_folder)
        else:
            for name in owned_files:
                files.remove(self.spark, f"{pending.replaced_folder}/{name}")
        self._own_files.difference_update(owned_files)

    def _data_files(self) -> dict[str, str]:
        """Map each data file name in the last committed version to its path."""
        if not (paths := get_pre_commit_files(self.spark, self.path)):
            self._require_whole()
            paths = {
                name: f"{self.path}/{name}"
                for name in files.list_names(self.spark, self.path)
            }
        return {name: path for name, path in paths.items() if files.is_data(name)}

    def _bounds(self) -> FileBounds:
        return FileBounds.from_json(self._read_note(_BOUNDS_FILE))

    def _read_note(self, name: str) -> str | None:
        pre_commit_files = get_pre_commit_files(self.spark, self.path)
        path = (
            f"{self.path}/{name}"
            if pre_commit_files is None
            else pre_commit_files.get(name)
        )
        return path and files.read_text(self.spark, path)

    def _require_whole(self) -> None:
        if not is_complete_table(self.spark, self.path):
            raise FileNotFoundError(f"There is no finished table at {self.path}")

    def _load(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
