"""Build a single table, write it, and return a DataFrame over the written output.

Each job overwrites the table in ``output_dir``. If none is given, it writes to a new directory in the
cluster's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardloom.plans.outputs import OutputFolder
from wardloom.scratch import new_scratch_path
from wardloom.sources.reader import Sources


def build_table(
    spark: SparkSession, source: str | Sources, name: str, output_dir: str | None = None
) -> DataFrame:
    """Build any table in :data:`wardloom.plans.outputs.TABLES` by name."""
    output = OutputFolder(spark, output_dir or new_scratch_path(spark, "output"))
    output.build(name, Sources.of(spark, source))
    return output.table(name).read()


def build_patient(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build one demographic record per patient, reconciled across admissions."""
    return build_table(spark, source, "patient", output_dir)


def build_hospitalization(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build one row per admission, with age and discharge category."""
    return build_table(spark, source, "hospitalization", output_dir)


def build_adt(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build the ADT table: each hospitalization's care unit stays, with the unit's category."""
    return build_table(spark, source, "adt", output_dir)


def build_adt_with_location_type(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build the ADT table with an extra column for the ICU type."""
    return build_table(spark, source, "adt_with_location_type", output_dir)


def build_vitals(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build deduplicated vital signs in standard units, with temperatures joined to their measurement site."""
    return build_table(spark, source, "vitals", output_dir)


def build_labs(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build deduplicated lab results, with numeric values parsed from comments and units converted."""
    return build_table(spark, source, "labs", output_dir)


def build_patient_assessments(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build a long-format table of coma, sedation, skin-risk, delirium and breathing-trial results."""
    return build_table(spark, source, "patient_assessments", output_dir)


def build_respiratory_support(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build a wide-format table of device, mode, settings and tracheostomy status per charted time."""
    return build_table(spark, source, "respiratory_support", output_dir)


def build_medication_admin_continuous(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build dose-change events from infusions, resolving conflicts between products of the same drug."""
    return build_table(spark, source, "medication_admin_continuous", output_dir)


def build_medication_admin_intermittent(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build one row per dose for the boluses and pushes excluded from the continuous table."""
    return build_table(spark, source, "medication_admin_intermittent", output_dir)


def build_position(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build the table of charted body positions, each classified as prone or not prone."""
    return build_table(spark, source, "position", output_dir)


def build_crrt_events(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build the table of continuous dialysis (CRRT) settings and outputs, mapped to their target variables."""
    return build_table(spark, source, "crrt_events", output_dir)


def build_crrt_therapy(
    spark: SparkSession, source: str | Sources, output_dir: str | None = None
) -> DataFrame:
    """Build a wide-format table of CRRT modality, flow rates and fluid removed per charted time."""
    return build_table(spark, source, "crrt_therapy", output_dir)
