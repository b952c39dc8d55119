"""The hospitalization table: one row per admission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from wardloom.functions.anchors import age_in_year
from wardloom.sources.reader import Sources
from wardloom.tables.schemas import HOSPITALIZATION_SCHEMA, to_output
from wardloom.tables.tally import NOOP_METRICS, MetricsCollector


def admissions_with_age(sources: Sources) -> DataFrame:
    """Left join admissions to patients and add ``age_at_admission``, which is null if the patient is missing."""
    joined_df = sources["admissions"].join(sources["patients"], "subject_id", "left")
    return joined_df.withColumn("age_at_admission", age_in_year(year("admittime")))


def hospitalization_table(
    sources: Sources, tally: MetricsCollector = NOOP_METRICS
) -> DataFrame:
    """Return admissions with age and discharge category ('Missing' if the location is null, null if it is unmapped)."""
    discharge_lookup = sources.vocabulary.sheet("discharge")
    admissions = discharge_lookup.attach(
        admissions_with_age(sources), "discharge_location", destination="category"
    )
    categorized_df = admissions.selectExpr(
        "*",
        "if(discharge_location IS NULL, 'Missing', destination) AS discharge_category",
    )
    return to_output(
        tally.count(
            categorized_df, discharges_without_category="discharge_category IS NULL"
        ),
        HOSPITALIZATION_SCHEMA,
        sources.clock,
        admission_dttm="admittime",
        discharge_dttm="dischtime",
        admission_type_name="admission_type",
        discharge_name="discharge_location",
    )
