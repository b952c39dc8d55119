"""The patient table: one demographic record per patient, consolidated across admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from wardloom.functions.clock import wall_micros
from wardloom.functions.columns import sort_key, sql_in_list
from wardloom.functions.text import recode
from wardloom.operators.joins import require_unique
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import Vocabulary
from wardloom.tables.schemas import PATIENT_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector

SEX_CATEGORIES = {"M": "Male", "F": "Female"}

# Race and ethnicity categories that carry no specific demographic information.
UNINFORMATIVE_CATEGORIES = ("Other", "Unknown")


def with_race_categories(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``race_category`` and ``ethnicity_category``: 'Unknown' if ``race`` is null, null if it is unmapped."""
    mapped_df = vocabulary.sheet("race").attach(
        df, "race", race_category="category", ethnicity_category="detail"
    )
    return mapped_df.withColumns(
        {
            name: expr(f"if(race IS NULL, 'Unknown', {name})")
            for name in ("race_category", "ethnicity_category")
        }
    )


def aggregate_admissions_by_patient(
    admissions_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each admitted patient's most frequent race, earliest death time and flags for conflicting categories.

    Race values are ranked by admission count. Ties are broken by preferring an informative value, then
    the most recently recorded one.
    """
    race_counts_df = admissions_df.groupBy("subject_id", "race").agg(
        count("*").alias("votes"),
        F.max("admittime").alias("last_stated"),
        F.min("deathtime").alias("deathtime"),
    )
    uninformative_sql = sql_in_list(UNINFORMATIVE_CATEGORIES)
    is_uninformative = expr(
        f"(race_category IN {uninformative_sql} AND ethnicity_category IN {uninformative_sql}) IS TRUE"
    )
    race_sort_key = sort_key(
        -col("votes"), is_uninformative, -wall_micros("last_stated"), "race"
    )
    return (
        with_race_categories(race_counts_df, vocabulary)
        .groupBy("subject_id")
        .agg(
            min_by(
                struct("race", "race_category", "ethnicity_category"), race_sort_key
            ).alias("winner"),
            F.min("deathtime").alias("deathtime"),
            expr("(min(race_category) < max(race_category)) IS TRUE AS race_varies"),
            expr(
                "(min(ethnicity_category) < max(ethnicity_category)) IS TRUE AS ethnicity_varies"
            ),
        )
        .select(
            "subject_id", "winner.*", "deathtime", "race_varies", "ethnicity_varies"
        )
    )


def patient_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Return one row per registered or admitted patient. Fails if ``patients`` has a duplicate ``subject_id``."""
    admitted_df = aggregate_admissions_by_patient(
        sources["admissions"], sources.vocabulary
    )
    registered_df = require_unique(
        sources["patients"].select("subject_id", "gender"), "subject_id"
    )
    patients_df = tally.count(
        registered_df.join(admitted_df, "subject_id", "full"),
        patients_with_several_races="race_varies",
        patients_with_several_ethnicities="ethnicity_varies",
    )
    return to_output(
        patients_df.withColumn("sex_category", recode("gender", SEX_CATEGORIES)),
        PATIENT_SCHEMA,
        sources.clock,
        race_name="race",
        ethnicity_name="race",
        sex_name="gender",
        death_dttm="deathtime",
    )
