"""Spontaneous breathing trials (SBT), which test whether a patient can be weaned from the ventilator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardloom.functions.text import recode
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources

# Item IDs recording whether a trial was completed and why it was stopped or deferred.
COMPLETED_ITEM = 224717
REASON_ITEMS = (224716, 224833)

OUTCOME_CATEGORY = "sbt_delivery_pass_fail"
REASON_CATEGORY = "sbt_fail_reason"
OUTCOMES = {"Yes": "Pass", "No": "Fail"}


def breathing_trial_rows(sources: Sources) -> DataFrame:
    """Return one row per charted outcome and one per reason for stopping or deferring a trial."""
    is_outcome = col("itemid") == COMPLETED_ITEM
    return read_routed_events(
        sources, "chartevents", (COMPLETED_ITEM, *REASON_ITEMS), assessment_name="label"
    ).select(
        "hadm_id",
        "charttime",
        "assessment_name",
        when(is_outcome, OUTCOME_CATEGORY)
        .otherwise(REASON_CATEGORY)
        .alias("assessment_category"),
        when(is_outcome, recode("value", OUTCOMES)).alias("categorical_value"),
        when(~is_outcome, col("value")).alias("text_value"),
    )


def breathing_trial_results(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return breathing trial outcomes and the reasons for failed or deferred trials."""
    return breathing_trial_rows(Sources.of(spark, source))
