"""Consistency checks for race and ethnicity across a patient's admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardloom.operators.duplicates import drop_duplicates_where, find_conflicting_rows
from wardloom.sources.reader import Sources
from wardloom.tables.patient import (
    UNINFORMATIVE_CATEGORIES,
    aggregate_admissions_by_patient,
    with_race_categories,
)


def race_variation_summary(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Compute the number and share of admitted patients with more than one race or ethnicity category."""
    sources = Sources.of(spark, source)
    return aggregate_admissions_by_patient(
        sources["admissions"], sources.vocabulary
    ).selectExpr(
        "count(*) AS patient_count",
        "count_if(race_varies) AS multi_race_patients",
        "count_if(ethnicity_varies) AS multi_ethnicity_patients",
        "try_divide(count_if(race_varies), count(*)) AS multi_race_share",
        "try_divide(count_if(ethnicity_varies), count(*)) AS multi_ethnicity_share",
    )


def multi_race_admissions(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return all admissions of patients with conflicting race categories, for manual review."""
    admissions = _admissions_with_race(Sources.of(spark, source)).drop(
        "ethnicity_category"
    )
    return find_conflicting_rows(
        admissions, ["subject_id"], "race_category", count_as="category_count"
    )


def informative_race_values(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count admissions per patient and race category, keeping Other or Unknown only if it is the sole category."""
    admissions = _admissions_with_race(Sources.of(spark, source))
    counts = admissions.groupBy("subject_id", "race_category").agg(
        count("*").alias("admission_count")
    )
    return drop_duplicates_where(
        counts, ["subject_id"], col("race_category").isin(*UNINFORMATIVE_CATEGORIES)
    )


def _admissions_with_race(sources: Sources) -> DataFrame:
    admissions = sources["admissions"].select(
        "hadm_id", "subject_id", "admittime", "race"
    )
    return with_race_categories(admissions, sources.vocabulary)
