"""The Braden scale for pressure injury risk: six subscales, totalling 6 (highest risk) to 23."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, nullif

from wardloom.functions.columns import sql_in_list
from wardloom.functions.text import recode
from wardloom.scores.panels import get_first_answers, append_total_rows
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources

BRADEN_ITEMS = range(224054, 224060)

# Question label -> (category, answers in ascending score order, starting at 1).
QUESTIONS = {
    "Braden Activity": (
        "braden_activity",
        ["Bedfast", "Chairfast", "Walks Occasionally", "Walks Frequently"],
    ),
    "Braden Friction/Shear": (
        "braden_friction",
        ["Problem", "Potential Problem", "No Apparent Problem"],
    ),
    "Braden Mobility": (
        "braden_mobility",
        ["Completely Immobile", "Very Limited", "Slight Limitations", "No Limitations"],
    ),
    "Braden Moisture": (
        "braden_moisture",
        ["Consistently Moist", "Moist", "Occasionally Moist", "Rarely Moist"],
    ),
    "Braden Nutrition": (
        "braden_nutrition",
        ["Very Poor", "Probably Inadequate", "Adequate", "Excellent"],
    ),
    "Braden Sensory Perception": (
        "braden_sensory",
        ["Completely Limited", "Very Limited", "Slight Impairment", "No Impairment"],
    ),
}


def braden_rows(sources: Sources) -> DataFrame:
    """Return one row per answer, plus a total when all six are scored. Unrecognized answers get a null score."""
    events_df = read_routed_events(
        sources, "chartevents", BRADEN_ITEMS, assessment_name="label"
    )
    category = recode(
        "assessment_name",
        {label: category for label, (category, _) in QUESTIONS.items()},
    )
    scale = recode(
        "assessment_name", {label: answers for label, (_, answers) in QUESTIONS.items()}
    )
    scored_df = get_first_answers(
        events_df.filter(f"assessment_name IN {sql_in_list(QUESTIONS)}")
    ).select(
        "hadm_id",
        "charttime",
        "assessment_name",
        category.alias("assessment_category"),
        nullif(array_position(scale, col("categorical_value")), lit(0))
        .cast("double")
        .alias("numerical_value"),
        "categorical_value",
    )
    total = expr(
        f"if(count(numerical_value) = {len(QUESTIONS)}, sum(numerical_value), NULL)"
    )
    return append_total_rows(scored_df, "braden_total", "numerical_value", total)


def braden_scores(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the six Braden subscale scores and the total for each complete panel."""
    return braden_rows(Sources.of(spark, source))
