"""The Critical-Care Pain Observation Tool (CPOT), for patients who cannot report their pain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from wardloom.functions.text import recode_by_word
from wardloom.operators.duplicates import keep_first
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources

CPOT_ITEMS = (229691, 229695, 229696, 229698)


class CpotComponent(NamedTuple):
    """A CPOT component: the keyword identifying its items, its category, and a keyword-to-score mapping."""

    word: str
    category: str
    scores: Mapping[str, int]


# Vocalization scores start at 1 here while the other components start at 0. Pass ``parts`` to override this.
CPOT_COMPONENTS = (
    CpotComponent("Facial", "cpot_facial", {"Relaxed": 0, "Tense": 1, "Grimacing": 2}),
    CpotComponent("Body", "cpot_body", {"Absence": 0, "Protection": 1, "Restless": 2}),
    CpotComponent("Muscle", "cpot_muscle", {"Relaxed": 0, "Tense": 1, "Very": 2}),
    CpotComponent(
        "Vocal", "cpot_vocalization", {"normal": 1, "moaning": 2, "sobbing": 3}
    ),
)


def cpot_rows(
    sources: Sources, parts: Sequence[CpotComponent] = CPOT_COMPONENTS
) -> DataFrame:
    """Return one row per hospitalization, chart time, component and score. The score is null if no keyword matches."""
    category = col("assessment_category")
    score = coalesce(
        *[
            when(category == part.category, recode_by_word("value", part.scores))
            for part in parts
        ]
    )
    events_df = (
        read_routed_events(
            sources, "chartevents", CPOT_ITEMS, assessment_name="abbreviation"
        )
        .select(
            "hadm_id", "charttime", "storetime", "itemid", "value", "assessment_name"
        )
        .withColumn(
            "assessment_category",
            recode_by_word("assessment_name", {p.word: p.category for p in parts}),
        )
        .filter(category.isNotNull())
        .withColumn("numerical_value", score.cast("double"))
    )
    deduplicated_df = keep_first(
        events_df,
        ["hadm_id", "charttime", "assessment_category", "numerical_value"],
        ["storetime", "itemid", "value"],
    )
    return deduplicated_df.withColumnRenamed("value", "categorical_value").select(
        "hadm_id",
        "charttime",
        "assessment_name",
        "assessment_category",
        "numerical_value",
        "categorical_value",
    )


def cpot_scores(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the four CPOT component scores, derived from their charted descriptions."""
    return cpot_rows(Sources.of(spark, source))
