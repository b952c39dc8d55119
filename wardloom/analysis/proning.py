"""Prone positioning usage by actual calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from wardloom.functions.anchors import real_year_band_start
from wardloom.functions.clock import utc_date
from wardloom.sources.reader import Sources
from wardloom.tables.position import position_table

BAND_YEARS = 3


def count_positions_by_year_band(
    position: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count total and prone position records per calendar year band. Records with no known year get a null band."""
    hadm_id = col("hospitalization_id").cast("bigint")
    shifted_year = year(utc_date("recorded_dttm"))
    band_start = real_year_band_start(col("shifted_year"))
    return (
        position.groupBy(hadm_id.alias("hadm_id"), shifted_year.alias("shifted_year"))
        .agg(
            count("*").alias("positions"),
            expr("count_if(position_category = 'prone') AS prone"),
        )
        .join(admissions, "hadm_id", "left")
        .join(patients, "subject_id", "left")
        .groupBy(
            band_start.alias("band_start_year"),
            (band_start + (BAND_YEARS - 1)).alias("band_end_year"),
        )
        .agg(
            F.sum("positions").alias("position_rows"),
            F.sum("prone").alias("prone_rows"),
            expr(
                "count(DISTINCT if(prone > 0, hadm_id, NULL)) AS prone_hospitalizations"
            ),
        )
    )


def prone_by_calendar_band(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count prone positioning per three-year calendar band, correcting for date shifting."""
    sources = Sources.of(spark, source)
    return count_positions_by_year_band(
        position_table(sources), sources["admissions"], sources["patients"]
    )
