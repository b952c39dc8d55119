"""Crash-safe table writes that preserve the last committed version on failure.

New files are written to a staging directory next to the table and committed by rename once complete. If a rename
fails, earlier renames are rolled back. A crashed job cannot roll back, so the renames are journaled first: readers
use the journal to locate the last version's files, and the next writer uses it to finish the commit. Replaced data
stays in the sibling ``_replaced`` directory until the owner clears it. Only one job may write to a table at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardloom.sources import files

log = logging.getLogger(__name__)


class _CommitPlan(NamedTuple):
    """The (source, target) renames of a commit: ``leaving`` backs up old data, then ``arriving`` publishes new data."""

    leaving: Sequence[Sequence[str]] = ()
    arriving: Sequence[Sequence[str]] = ()


@dataclass(frozen=True)
class PendingWrite:
    """A staged write that will replace all or part of the table at ``table_path``."""

    spark: SparkSession
    table_path: str
    tag: str

    @property
    def folder(self) -> str:
        return _sibling_path(self.table_path, "_drafts", self.tag)

    @property
    def replaced_folder(self) -> str:
        return _sibling_path(self.table_path, "_replaced", self.tag)

    def replace_table(self) -> None:
        """Replace the entire table with the staging directory."""
        backup_moves = (
            [(self.table_path, self.replaced_folder)]
            if files.exists(self.spark, self.table_path)
            else []
        )
        _commit(
            self.spark,
            self.table_path,
            _CommitPlan(backup_moves, [(self.folder, self.table_path)]),
        )

    def replace_files(self, old_names: Sequence[str], new_names: Sequence[str]) -> None:
        """Replace the table files in ``old_names`` with the staged files in ``new_names``."""
        backup_moves = [
            (f"{self.table_path}/{name}", f"{self.replaced_folder}/{name}")
            for name in old_names
        ]
        publish_moves = [
            (f"{self.folder}/{name}", f"{self.table_path}/{name}") for name in new_names
        ]
        _commit(self.spark, self.table_path, _CommitPlan(backup_moves, publish_moves))


@contextmanager
def drafting(spark: SparkSession, table_path: str) -> Iterator[PendingWrite]:
    """Yield a pending write and delete its staging directory on exit, unless an incomplete commit still needs it."""
    recover_commit(spark, table_path)
    with _open_pending_write(spark, table_path) as pending_write:
        yield pending_write


def replace_table(df: DataFrame, table_path: str) -> None:
    """Write ``df`` as Parquet, replacing any existing data at ``table_path``.

    An existing journal is kept until the data is written, as it may be the only sign of a partially written table.
    """
    with _open_pending_write(df.sparkSession, table_path) as pending_write:
        df.write.parquet(pending_write.folder)
        recover_commit(df.sparkSession, table_path)
        pending_write.replace_table()


def recover_commit(spark: SparkSession, table_path: str) -> None:
    """Complete the table's last commit if it was interrupted."""
    if (plan := _read_pending_commit(spark, table_path)) is not None:
        _apply_commit(spark, table_path, plan)


def get_pre_commit_files(spark: SparkSession, table_path: str) -> dict[str, str] | None:
    """Map pre-commit file names to their current paths, or return ``None`` if no commit is pending. Read-only."""
    if (plan := _read_pending_commit(spark, table_path)) is None:
        return None
    backup_paths = {
        source: target for source, target in plan.leaving if files.exists(spark, target)
    }
    published_paths = {
        target for source, target in plan.arriving if not files.exists(spark, source)
    }
    folder = backup_paths.pop(table_path.rstrip("/"), table_path.rstrip("/"))
    folder_files = (
        {}
        if folder in published_paths
        else {name: f"{folder}/{name}" for name in files.list_names(spark, folder)}
    )
    remaining_files = {
        name: path for name, path in folder_files.items() if path not in published_paths
    }
    return remaining_files | {
        posixpath.basename(source): target for source, target in backup_paths.items()
    }


def has_incomplete_write(spark: SparkSession, table_path: str) -> bool:
    """Return whether a commit or a direct Spark write is known to have started but not finished."""
    if files.exists(spark, _journal_path(table_path)):
        return True
    write_started = files.exists(spark, f"{table_path}/_temporary")
    return write_started and not files.exists(
        spark, f"{table_path}/{files.SUCCESS_MARKER}"
    )


def is_complete_table(spark: SparkSession, table_path: str) -> bool:
    """Return whether the path holds a complete table. The success marker is optional, as other tools omit it."""
    if not files.exists(spark, table_path) or has_incomplete_write(spark, table_path):
        return False
    return files.exists(spark, f"{table_path}/{files.SUCCESS_MARKER}") or bool(
        files.first_data_file(spark, table_path)
    )


@contextmanager
def _open_pending_write(spark: SparkSession, table_path: str) -> Iterator[PendingWrite]:
    pending_write = PendingWrite(spark, table_path.rstrip("/"), uuid.uuid4().hex)
    try:
        yield pending_write
    finally:
        if pending_write.tag not in (
            files.read_text(spark, _journal_path(table_path)) or ""
        ):
            files.remove(spark, pending_write.folder)


def _commit(spark: SparkSession, table_path: str, plan: _CommitPlan) -> None:
    files.write_text(spark, _journal_path(table_path), json.dumps(plan) + "\n")
    _apply_commit(spark, table_path, plan)


def _apply_commit(spark: SparkSession, table_path: str, plan: _CommitPlan) -> None:
    """Apply the plan, rolling back on failure. Moves are idempotent, so either direction can start from any step."""
    moves = [*plan.leaving, *plan.arriving]
    try:
        for source, target in moves:
            files.move(spark, source, target)
    except BaseException:
        try:
            for source, target in reversed(moves):
                files.move(spark, target, source)
            files.remove(spark, _journal_path(table_path))
        except Exception:
            log.exception(
                "Could not undo the failed change of %s; the next change will first finish it",
                table_path,
            )
        raise
    files.remove(spark, _journal_path(table_path))


def _read_pending_commit(spark: SparkSession, table_path: str) -> _CommitPlan | None:
    if (journal := files.read_text(spark, _journal_path(table_path))) is None:
        return None
    # No files are moved until the journal's trailing newline is written.
    entries = json.loads(journal) if journal.endswith("\n") else []
    if not any(isinstance(part, str) for entry in entries for part in entry):
        return _CommitPlan(*entries)
    # Journals persist across jobs, so support the legacy format that stores all moves in a single list.
    backup_moves = [
        (source, target)
        for source, target in entries
        if "_replaced" in target.split("/")[-3:-1]
    ]
    return _CommitPlan(backup_moves, entries[len(backup_moves) :])


def _journal_path(table_path: str) -> str:
    return _sibling_path(table_path, "_drafts", "journal")


def _sibling_path(table_path: str, folder: str, suffix: str) -> str:
    parent, name = posixpath.split(table_path.rstrip("/"))
    return posixpath.join(parent, folder, f"{name}-{suffix}")
