"""Duration and dose of exposure to continuously infused drugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, unix_micros

from wardloom.functions.clock import HOUR
from wardloom.operators.duplicates import keep_first
from wardloom.operators.timeline import Timeline, forward_fill, scan
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.medications import medication_admin_continuous_table

VASOACTIVE_GROUP = "vasoactives"


def build_infusion_periods(
    medications: DataFrame, med_group: str = VASOACTIVE_GROUP
) -> DataFrame:
    """Return the periods (``admin_dttm`` to ``until_dttm``) in which a drug in ``med_group`` had a positive dose.

    Each dose applies until the drug's next event, and the last dose has zero duration. Ties on timestamp resolve to
    the largest dose.
    """
    drug_keys = ["hospitalization_id", "med_category"]
    events = medications.filter(col("med_group") == med_group).filter(
        "admin_dttm IS NOT NULL"
    )
    deduplicated = keep_first(
        events.select(*drug_keys, "admin_dttm", "med_dose", "med_dose_unit"),
        [*drug_keys, "admin_dttm"],
        [-col("med_dose"), "med_dose_unit"],
    )
    reverse_timeline = Timeline(drug_keys, -unix_micros("admin_dttm"))
    periods = scan(
        checkpoint(deduplicated),
        reverse_timeline,
        until_dttm=forward_fill("admin_dttm", exclusive=True),
    )
    return periods.filter("med_dose > 0").withColumn(
        "until_dttm", coalesce("until_dttm", "admin_dttm")
    )


def summarize_exposure(periods: DataFrame) -> DataFrame:
    """Aggregate start time, infusion hours, time-weighted dose and peak dose per hospitalization, drug and unit."""
    hours_sql = f"((unix_micros(until_dttm) - unix_micros(admin_dttm)) / {HOUR})"
    return periods.groupBy("hospitalization_id", "med_category", "med_dose_unit").agg(
        F.min("admin_dttm").alias("first_dttm"),
        expr(f"sum({hours_sql}) AS running_hours"),
        expr(f"sum(med_dose * {hours_sql}) AS dose_hours"),
        F.max("med_dose").alias("peak_dose"),
    )


def vasoactive_exposure(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the infusion duration and time-weighted dose of each vasoactive drug per hospitalization."""
    return summarize_exposure(
        build_infusion_periods(
            medication_admin_continuous_table(Sources.of(spark, source))
        )
    )
