"""The Richmond Agitation-Sedation Scale (RASS), from -5 (unarousable) to +4 (combative)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from wardloom.functions.numbers import parse_number
from wardloom.operators.duplicates import keep_first
from wardloom.operators.spreading import repartition_by_keys
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources

RASS_ITEM = 228096


def rass_rows(sources: Sources) -> DataFrame:
    """Return one row per hospitalization, chart time and score.

    The score is parsed from the start of the charted text, e.g. '-2 Light sedation'.
    """
    events_df = read_routed_events(sources, "chartevents", [RASS_ITEM]).select(
        "hadm_id",
        "charttime",
        "storetime",
        "value",
        parse_number(substring("value", 1, 3)).alias("numerical_value"),
    )
    partitioned_df = repartition_by_keys(events_df, ["hadm_id", "charttime"])
    return keep_first(
        partitioned_df,
        ["hadm_id", "charttime", "numerical_value"],
        ["storetime", "value"],
    ).selectExpr(
        "hadm_id",
        "charttime",
        "'Richmond-RAS Scale' AS assessment_name",
        "'RASS' AS assessment_category",
        "numerical_value",
        "value AS text_value",
    )


def rass_scores(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return deduplicated, signed RASS scores parsed from the charted text."""
    return rass_rows(Sources.of(spark, source))
