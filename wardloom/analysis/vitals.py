"""Summaries of the vitals table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from wardloom.functions.clock import utc_hour
from wardloom.sources.reader import Sources
from wardloom.tables.vitals import vitals_table

HOURLY_VITAL_SIGNS = (
    "heart_rate",
    "respiratory_rate",
    "sbp",
    "dbp",
    "map",
    "spo2",
    "temp_c",
)


def summarize_vitals(vitals: DataFrame) -> DataFrame:
    """Compute the count, min, mean, max and first and last timestamps per hospitalization and vital sign."""
    return (
        vitals.filter("vital_value IS NOT NULL")
        .groupBy("hospitalization_id", "vital_category")
        .agg(
            count("*").alias("reading_count"),
            F.min("vital_value").alias("min_value"),
            avg("vital_value").alias("mean_value"),
            F.max("vital_value").alias("max_value"),
            F.min("recorded_dttm").alias("first_dttm"),
            F.max("recorded_dttm").alias("last_dttm"),
        )
    )


def vitals_summary_per_hospitalization(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Summarize the count, range and first and last timestamps of each vital sign per hospitalization."""
    return summarize_vitals(vitals_table(Sources.of(spark, source)))


def resample_hourly(
    vitals: DataFrame, vital_signs: Sequence[str] = HOURLY_VITAL_SIGNS
) -> DataFrame:
    """Average each vital sign per hospitalization and UTC hour. Empty hours are omitted; nothing is forward-filled."""
    category = col("vital_category")
    value = col("vital_value")
    mean_cols = [
        avg(when(category == sign, value)).alias(f"{sign}_mean") for sign in vital_signs
    ]
    return (
        vitals.filter(category.isin(*vital_signs) & value.isNotNull())
        .groupBy("hospitalization_id", utc_hour("recorded_dttm").alias("hour_dttm"))
        .agg(count("*").alias("reading_count"), *mean_cols)
        .filter("hour_dttm IS NOT NULL")
    )


def hourly_vitals_wide(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Resample vital signs to wide format, with one row per hospitalization and hour."""
    return resample_hourly(
        vitals_table(Sources.of(spark, source).only(vitals=HOURLY_VITAL_SIGNS))
    )
