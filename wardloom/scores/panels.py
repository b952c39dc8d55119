"""Helpers for assessment panels, whose answers are stored as separate events with the same chart time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, struct

from wardloom.operators.duplicates import keep_first
from wardloom.operators.spreading import repartition_by_keys

# Assessment name for totals that are computed rather than charted.
COMPUTED_TOTAL = "COMPUTED FROM SUB-SCORES"

_PANEL_KEYS = ("hadm_id", "charttime")


def get_first_answers(events_df: DataFrame) -> DataFrame:
    """Return the earliest stored non-null answer per panel and ``assessment_name``, as ``categorical_value``."""
    answers_df = events_df.filter("value IS NOT NULL").selectExpr(
        *_PANEL_KEYS, "assessment_name", "value AS categorical_value", "storetime"
    )
    partitioned_df = repartition_by_keys(answers_df, _PANEL_KEYS)
    return keep_first(
        partitioned_df,
        [*_PANEL_KEYS, "assessment_name"],
        ["storetime", "categorical_value"],
    ).drop("storetime")


def append_total_rows(
    df: DataFrame, category: str, total_column: str, total: Column
) -> DataFrame:
    """Append a total row to the answers of each panel whose ``total`` aggregate is not null.

    Answers are collected in the same aggregation as the total to avoid computing them twice.
    A panel has at most one answer per question, so the collected arrays stay small.
    """
    fields = [name for name in df.columns if name not in _PANEL_KEYS]
    values = {
        "assessment_name": f"'{COMPUTED_TOTAL}'",
        "assessment_category": f"'{category}'",
        total_column: "total",
    }
    total_row = ", ".join(f"'{name}', {values.get(name, 'NULL')}" for name in fields)
    panels_df = df.groupBy(*_PANEL_KEYS).agg(
        collect_list(struct(*fields)).alias("answers"), total.alias("total")
    )
    return panels_df.selectExpr(
        *_PANEL_KEYS,
        f"inline(if(total IS NULL, answers, concat(answers, array(named_struct({total_row})))))",
    )
