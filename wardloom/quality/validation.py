"""Data quality rules and validation jobs for the output tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from wardloom.operators.rules import (
    Rule,
    all_null,
    get_failure_cases,
    has_payload,
    in_order,
    in_range,
    in_set,
    not_null,
    set_equals,
    validate,
)
from wardloom.plans.outputs import STANDARD_TABLES
from wardloom.scores.breathing_trials import (
    OUTCOME_CATEGORY,
    OUTCOMES,
    REASON_CATEGORY,
    breathing_trial_rows,
)
from wardloom.scratch import checkpoint, new_scratch_path
from wardloom.sources.drafts import replace_table
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import Vocabulary
from wardloom.tables.assessments import patient_assessments_table
from wardloom.tables.labs import RESULT_DEDUP_KEYS, labs_table
from wardloom.tables.patient import SEX_CATEGORIES
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.schemas import (
    RESPIRATORY_SETTING_COLUMNS,
    RESPIRATORY_TEXT_COLUMNS,
)

log = logging.getLogger(__name__)

# Oxygen device and ventilator mode categories allowed by the output format.
DEVICE_CATEGORIES = (
    "IMV",
    "NIPPV",
    "CPAP",
    "High Flow NC",
    "Face Mask",
    "Trach Collar",
    "Nasal Cannula",
    "Other",
)
MODE_CATEGORIES = (
    "Assist Control-Volume Control",
    "Pressure Control",
    "Pressure-Regulated Volume Control",
    "SIMV",
    "Pressure Support/CPAP",
    "Volume Support",
    "Other",
    "Blow by",
)

RESPIRATORY_VALUE_COLUMNS = (*RESPIRATORY_TEXT_COLUMNS, *RESPIRATORY_SETTING_COLUMNS)

REQUIRED_COLUMNS = {
    "patient": ("patient_id",),
    "hospitalization": (
        "patient_id",
        "hospitalization_id",
        "admission_dttm",
        "age_at_admission",
        "discharge_category",
    ),
    "adt": ("patient_id", "hospitalization_id", "in_dttm"),
    "vitals": ("hospitalization_id", "recorded_dttm", "vital_category", "vital_value"),
    "labs": (
        "hospitalization_id",
        "lab_collect_dttm",
        "lab_result_dttm",
        "lab_name",
        "lab_category",
    ),
    "patient_assessments": (
        "hospitalization_id",
        "recorded_dttm",
        "assessment_name",
        "assessment_category",
        "assessment_group",
    ),
    "respiratory_support": ("hospitalization_id", "recorded_dttm", "tracheostomy"),
    "medication_admin_continuous": (
        "hospitalization_id",
        "admin_dttm",
        "med_category",
        "med_group",
        "med_dose",
    ),
    "position": ("hospitalization_id", "recorded_dttm", "position_category"),
}

# Tables that allow additional site-specific columns.
EXTENSIBLE_TABLES = ("adt", "patient_assessments")

# Columns of the labs table that cannot be populated from these sources.
UNUSED_LAB_COLUMNS = (
    "lab_order_dttm",
    "lab_order_name",
    "lab_order_category",
    "lab_specimen_name",
    "lab_specimen_category",
    "lab_loinc_code",
)


def get_table_rules(table: str, vocabulary: Vocabulary) -> list[Rule]:
    """Return the not-null and value constraints for a standard table."""
    rules = [not_null(column) for column in REQUIRED_COLUMNS[table]]
    match table:
        case "patient":
            rules += [in_set("sex_category", tuple(SEX_CATEGORIES.values()))]
        case "hospitalization":
            rules += [
                in_range("age_at_admission", 0, 120),
                in_order("admission_dttm", "discharge_dttm"),
            ]
        case "adt":
            rules += [in_order("in_dttm", "out_dttm")]
        case "labs":
            rules += [
                *map(all_null, UNUSED_LAB_COLUMNS),
                in_set("lab_category", vocabulary.sheet("lab_categories")),
            ]
        case "respiratory_support":
            rules += [
                in_range("fio2_set", 0.2, 1),
                in_set("device_category", DEVICE_CATEGORIES),
                has_payload(RESPIRATORY_VALUE_COLUMNS),
                set_equals("mode_category", MODE_CATEGORIES),
            ]
        case "medication_admin_continuous":
            rules += [in_range("med_dose", 0, float("inf"))]
        case "position":
            rules += [in_set("position_category", ("prone", "not_prone"))]
    return rules


def validate_table(table: str, df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Validate a standard table, newly built or read from storage, against its schema and rules."""
    return validate(
        df,
        get_table_rules(table, vocabulary),
        STANDARD_TABLES[table].schema,
        table in EXTENSIBLE_TABLES,
    )


def validate_tables(tables: dict[str, DataFrame], vocabulary: Vocabulary) -> DataFrame:
    """Validate several tables and union the results into one report with a ``table_name`` column."""
    reports = [
        validate_table(name, df, vocabulary).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def validate_breathing_trials(trials_df: DataFrame) -> DataFrame:
    """Check that exactly the expected categories and outcomes occur. A missing value means item IDs have changed."""
    category_rule = set_equals(
        "assessment_category", (OUTCOME_CATEGORY, REASON_CATEGORY)
    )
    return validate(
        trials_df,
        [category_rule, set_equals("categorical_value", tuple(OUTCOMES.values()))],
    )


def rows_without_payload(respiratory_support: DataFrame) -> DataFrame:
    """Return rows whose text and setting columns are all null, with their fraction of the table as ``share``."""
    is_empty = has_payload(RESPIRATORY_VALUE_COLUMNS).row_fails
    empty_fraction = respiratory_support.agg(avg(is_empty.cast("int"))).first()[0]
    return respiratory_support.filter(is_empty).select(
        "hospitalization_id",
        "recorded_dttm",
        "tracheostomy",
        lit(empty_fraction).cast("double").alias("share"),
    )


def validate_labs(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Validate the labs table and return the number of failing rows per rule."""
    sources = Sources.of(spark, source)
    return validate_table("labs", labs_table(sources), sources.vocabulary)


def list_lab_failure_cases(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return one row per lab result and failed rule."""
    sources = Sources.of(spark, source)
    id_columns = ["hospitalization_id", *RESULT_DEDUP_KEYS, "lab_name"]
    return get_failure_cases(
        labs_table(sources), get_table_rules("labs", sources.vocabulary), id_columns
    )


def validate_respiratory_support(
    spark: SparkSession, source: str | Sources, report_dir: str | None = None
) -> DataFrame:
    """Validate the respiratory support table and write rows with all-null value columns to ``report_dir``."""
    sources = Sources.of(spark, source)
    respiratory_df = checkpoint(respiratory_support_table(sources))
    report_path = f"{report_dir or new_scratch_path(spark, 'report')}/rows_without_payload.parquet"
    replace_table(rows_without_payload(respiratory_df), report_path)
    log.info(
        "Listed the respiratory rows without payload, with their share, in %s",
        report_path,
    )
    return validate_table("respiratory_support", respiratory_df, sources.vocabulary)


def validate_patient_assessments(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Validate the required columns of the assessments table and the breathing trial value sets."""
    sources = Sources.of(spark, source)
    report_df = validate_table(
        "patient_assessments", patient_assessments_table(sources), sources.vocabulary
    )
    return report_df.unionByName(
        validate_breathing_trials(breathing_trial_rows(sources))
    )


def validate_core_tables(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Validate the patient, hospitalization, ADT, vitals, medication and position tables."""
    sources = Sources.of(spark, source)
    names = (
        "patient",
        "hospitalization",
        "adt",
        "vitals",
        "medication_admin_continuous",
        "position",
    )
    return validate_tables(
        {name: STANDARD_TABLES[name].build(sources) for name in names},
        sources.vocabulary,
    )
