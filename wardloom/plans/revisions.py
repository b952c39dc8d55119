"""Apply revised mapping sheets to the output tables, rebuilding only the affected ones.

Each table stores a snapshot of the mapping entries it was built with. Diffing it against the current sheets detects
affected tables automatically. Edits to notes or inactive rows do not trigger a rebuild.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit

from wardloom.concurrency import run_concurrently
from wardloom.operators.compare import diff_rows
from wardloom.operators.small import create_local_dataframe
from wardloom.plans.incremental import base_record, with_deliveries
from wardloom.plans.outputs import STANDARD_TABLES, TABLES, OutputFolder
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import LOOKUP_COLUMNS

_LOOKUP_ENTRY_SCHEMA = ", ".join(
    f"{name} string" for name in ("table_name", *LOOKUP_COLUMNS)
)
_REPORT_SCHEMA = "table_name string, changed_keys bigint, action string, row_count bigint, rows_added bigint, rows_removed bigint"


def revised_entries(
    output: OutputFolder,
    sources: Sources,
    tables: Sequence[str] = tuple(STANDARD_TABLES),
) -> DataFrame:
    """Return the mapping entries added or removed since each table was built. A modified entry appears as both."""

    def union_entries(get_entries: Callable[[str], DataFrame]) -> DataFrame:
        tagged_dfs = (
            get_entries(name).select(lit(name), "*")
            for name in tables
            if TABLES[name].sheets
        )
        return reduce(
            DataFrame.union,
            tagged_dfs,
            create_local_dataframe(output.spark, [], _LOOKUP_ENTRY_SCHEMA),
        )

    current_entries = union_entries(
        lambda name: sources.vocabulary.lookups(TABLES[name].sheets)
    )
    return diff_rows(union_entries(output.lookups_of), current_entries).drop(
        "old_count", "new_count"
    )


def apply_revision(
    output: OutputFolder,
    sources: Sources,
    tables: Sequence[str] = tuple(STANDARD_TABLES),
    max_concurrent: int = 4,
) -> DataFrame:
    """Rebuild the ``tables`` that have :func:`revised_entries` in ``sources``, and report on all ``tables``.

    A rebuilt table keeps its options and applied deliveries; unaffected tables are not rewritten. Nothing is rebuilt
    if the source tables have also changed. A table that fails is left unchanged and is picked up again by the next
    run; the others are rebuilt before the error is raised.

    The report lists each table's ``changed_keys``, ``action``, ``row_count``, ``rows_added`` and ``rows_removed``.
    The last two compare entire rows and include duplicates.
    """
    metadata_by_table = {name: base_record(output, name, sources) for name in tables}
    changes_by_table = revised_entries(output, sources, tables).groupBy("table_name")
    changed_keys = dict(
        changes_by_table.agg(count_distinct("sheet", "lookup_key")).collect()
    )

    def rebuild_if_changed(name: str) -> tuple:
        if name not in changed_keys:
            return name, 0, "kept", output.table(name).read().count(), 0, 0
        metadata = metadata_by_table[name]
        merged_sources = with_deliveries(
            sources, [output.ledger.read(entry) for entry in metadata["deliveries"]]
        )
        recipe = TABLES[name].recipe(sources, metadata["recipe"]["options"])
        old_df = output.store(
            name, merged_sources, {**metadata, "recipe": recipe}
        ).read()
        new_df = output.table(name).read()
        delta = col("new_count") - col("old_count")
        added, removed = (
            diff_rows(old_df, new_df)
            .agg(*(F.sum(greatest(n, lit(0))) for n in (delta, -delta)))
            .first()
        )
        return (
            name,
            changed_keys[name],
            "regenerated",
            new_df.count(),
            added or 0,
            removed or 0,
        )

    return create_local_dataframe(
        output.spark,
        run_concurrently(output.spark, rebuild_if_changed, tables, max_concurrent),
        _REPORT_SCHEMA,
    )
