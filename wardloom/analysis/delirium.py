"""Daily delirium and coma status, used to derive outcomes such as days alive without delirium or coma."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardloom.functions.clock import utc_date
from wardloom.scores.cam_icu import cam_icu_rows
from wardloom.scores.gcs import gcs_rows
from wardloom.scores.rass import rass_rows
from wardloom.sources.reader import Sources
from wardloom.tables.assessments import patient_assessments_table

# A patient at or below this RASS sedation score does not respond to voice.
COMA_RASS_THRESHOLD = -4

_STATUS_SQL = f"""
    CASE
        WHEN cam_positive > 0 THEN 'delirium'
        WHEN rass_max <= {COMA_RASS_THRESHOLD} THEN 'coma'
        WHEN cam_negative > 0 THEN 'clear'
        ELSE 'unassessed'
    END
"""


def classify_days(assessments: DataFrame) -> DataFrame:
    """Aggregate assessments by hospitalization and UTC date, and assign each day a status.

    A day is delirium if any CAM-ICU screening was positive, otherwise coma if its maximum RASS is at or below
    ``COMA_RASS_THRESHOLD``. Remaining days are clear if a screening was negative, and unassessed otherwise.
    """
    return (
        assessments.filter(
            "recorded_dttm IS NOT NULL AND assessment_category IN ('RASS', 'gcs_total', 'cam_total')"
        )
        .groupBy("hospitalization_id", utc_date("recorded_dttm").alias("utc_date"))
        .agg(
            expr(
                "min(numerical_value) FILTER (WHERE assessment_category = 'RASS') AS rass_min"
            ),
            expr(
                "max(numerical_value) FILTER (WHERE assessment_category = 'RASS') AS rass_max"
            ),
            expr(
                "min(numerical_value) FILTER (WHERE assessment_category = 'gcs_total') AS gcs_min"
            ),
            expr(
                "count_if(assessment_category = 'cam_total' AND categorical_value = 'Positive') AS cam_positive"
            ),
            expr(
                "count_if(assessment_category = 'cam_total' AND categorical_value = 'Negative') AS cam_negative"
            ),
        )
        .withColumn("status", expr(_STATUS_SQL))
    )


def daily_delirium_coma_status(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Classify each hospital day that has assessments as delirium, coma, clear or unassessed."""
    instruments = (gcs_rows, rass_rows, cam_icu_rows)
    return classify_days(
        patient_assessments_table(Sources.of(spark, source), instruments=instruments)
    )
