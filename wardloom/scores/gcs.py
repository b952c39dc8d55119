"""The Glasgow Coma Scale (GCS): motor, verbal and eye responses and their total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from wardloom.functions.clock import HOUR, wall_micros
from wardloom.operators.reshape import fan_out
from wardloom.operators.spreading import repartition_by_keys
from wardloom.operators.timeline import Timeline, with_last_value_within
from wardloom.sources.reader import Sources

# Item ID and normal (unimpaired) score for each component.
COMPONENT_ITEMS = {"motor": 223901, "verbal": 223900, "eyes": 220739}
NORMAL_SCORES = {"motor": 6, "verbal": 5, "eyes": 4}

# Verbal response charted for an intubated patient who cannot speak. It is scored 0.
INTUBATED = "No Response-ETT"

# Components are forward-filled from the previous exam only if the gap is strictly shorter than this window.
FORWARD_FILL_WINDOW = 6 * HOUR


def gcs_rows(sources: Sources) -> DataFrame:
    """Return four rows per exam: the total and the three components, including null ones.

    Missing components are forward-filled only from the immediately preceding exam of the same stay.
    """
    exams_df = _pivot_gcs_components(sources["chartevents"])
    timeline = Timeline(["stay_id"], wall_micros("charttime"), ["subject_id"])
    exams_df = with_last_value_within(
        exams_df,
        timeline,
        "before",
        struct(*COMPONENT_ITEMS),
        within=FORWARD_FILL_WINDOW - 1,
    )
    exams_df = exams_df.join(
        sources["icustays"].select("stay_id", "hadm_id"), "stay_id"
    )

    assessments = [
        ("gcs", "gcs_total", _total()),
        ("gcs_motor", "gcs_motor", _forward_fill_expr("motor")),
        ("gcs_verbal", "gcs_verbal", _forward_fill_expr("verbal")),
        ("gcs_eyes", "gcs_eye", _forward_fill_expr("eyes")),
    ]
    return fan_out(
        exams_df,
        keep=["subject_id", "hadm_id", "stay_id", "charttime"],
        names=["assessment_name", "assessment_category", "numerical_value"],
        variants=[
            [lit(name), lit(category), expr(score_expr)]
            for name, category, score_expr in assessments
        ],
    )


def gcs_scores(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return GCS totals and component scores per ICU stay and chart time."""
    return gcs_rows(Sources.of(spark, source))


def _pivot_gcs_components(chartevents: DataFrame) -> DataFrame:
    score = f"if(itemid = {COMPONENT_ITEMS['verbal']} AND value = '{INTUBATED}', 0, valuenum)"
    return (
        repartition_by_keys(
            chartevents.filter(col("itemid").isin(*COMPONENT_ITEMS.values())),
            ["stay_id", "charttime"],
        )
        .groupBy("subject_id", "stay_id", "charttime")
        .agg(
            *[
                expr(f"max(if(itemid = {item}, {score}, NULL)) AS {name}")
                for name, item in COMPONENT_ITEMS.items()
            ]
        )
    )


def _forward_fill_expr(component: str) -> str:
    return f"coalesce({component}, before.{component})"


def _total() -> str:
    """Build the SQL expression for the GCS total.

    Sedation for intubation is not coma, so an intubated exam gets the normal total and its components are not
    forward-filled into the next exam's total.
    """
    current_sum = " + ".join(
        f"coalesce({name}, {normal})" for name, normal in NORMAL_SCORES.items()
    )
    filled_sum = " + ".join(
        f"coalesce({_forward_fill_expr(name)}, {normal})"
        for name, normal in NORMAL_SCORES.items()
    )
    normal_total = sum(NORMAL_SCORES.values())
    return f"if({_forward_fill_expr('verbal')} = 0, {normal_total}, if(before.verbal = 0, {current_sum}, {filled_sum}))"
