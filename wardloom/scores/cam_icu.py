"""The Confusion Assessment Method for the ICU (CAM-ICU), a delirium screening tool.

Item IDs differ between versions of the form, so questions are matched by label.
"""

from __future__ import annotations

from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when

from wardloom.functions.text import recode
from wardloom.scores.panels import get_first_answers, append_total_rows
from wardloom.sources.events import read_routed_events
from wardloom.sources.reader import Sources

# Item IDs for all three versions of the form.
CAM_ITEMS = (*range(228300, 228304), *range(228334, 228338), *range(229324, 229327))

# The oldest version uses a different label for the mental status question.
OLD_MENTAL_STATUS_ITEM = 228300

# Question labels as they appear in the item dictionary.
MENTAL_STATUS = "CAM-ICU MS Change"
INATTENTION = "CAM-ICU Inattention"
DISORGANIZED_THINKING = "CAM-ICU Disorganized thinking"
ALTERED_CONSCIOUSNESS = "CAM-ICU Altered LOC"
CONSCIOUSNESS_BY_RASS = "CAM-ICU RASS LOC"

CATEGORIES = {
    MENTAL_STATUS: "cam_mental",
    INATTENTION: "cam_inattention",
    DISORGANIZED_THINKING: "cam_thinking",
    ALTERED_CONSCIOUSNESS: "cam_loc",
    CONSCIOUSNESS_BY_RASS: "cam_loc",
}


def normalize_question_label() -> Column:
    """Normalize an event's dictionary ``label`` across versions of the form."""
    return expr(f"if(itemid = {OLD_MENTAL_STATUS_ITEM}, '{MENTAL_STATUS}', label)")


def cam_icu_rows(sources: Sources) -> DataFrame:
    """Return one row per answer, plus the screening result when the answers are conclusive."""
    events_df = read_routed_events(sources, "chartevents", CAM_ITEMS, label="label")
    answers_df = get_first_answers(
        events_df.withColumn("assessment_name", normalize_question_label())
    ).select(
        "hadm_id",
        "charttime",
        "assessment_name",
        recode("assessment_name", CATEGORIES).alias("assessment_category"),
        "categorical_value",
    )
    return append_total_rows(
        answers_df, "cam_total", "categorical_value", _delirium_result()
    )


def cam_icu_results(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the four CAM-ICU features and the derived screening result."""
    return cam_icu_rows(Sources.of(spark, source))


def _delirium_result() -> Column:
    """Delirium takes a mental change, inattention, and either disorganized thinking or altered consciousness."""
    mental = _get_answer(MENTAL_STATUS)
    inattention = _get_answer(INATTENTION)
    thinking = _get_answer(DISORGANIZED_THINKING)
    consciousness = coalesce(
        _get_answer(ALTERED_CONSCIOUSNESS), _get_answer(CONSCIOUSNESS_BY_RASS)
    )
    is_yes = methodcaller("contains", "Yes")
    is_no = methodcaller("contains", "No")
    is_positive = (
        is_yes(mental)
        & is_yes(inattention)
        & (is_yes(thinking) | is_yes(consciousness))
    )
    is_negative = (
        is_no(mental) | is_no(inattention) | (is_no(thinking) & is_no(consciousness))
    )
    return when(is_positive, "Positive").when(is_negative, "Negative")


def _get_answer(question: str) -> Column:
    return expr(f"max(if(assessment_name = '{question}', categorical_value, NULL))")
