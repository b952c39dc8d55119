"""Select a study cohort from the output tables and export each table filtered to that cohort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from wardloom.concurrency import run_concurrently
from wardloom.operators.duplicates import keep_first
from wardloom.operators.small import create_local_dataframe
from wardloom.plans.outputs import STANDARD_TABLES, TABLES, OutputFolder
from wardloom.scratch import checkpoint, new_scratch_path
from wardloom.sources import files
from wardloom.sources.reader import Sources

_REPORT_SCHEMA = (
    "kind string, name string, row_count bigint, id_count bigint, excluded_count bigint"
)


@dataclass(frozen=True)
class Criterion:
    """A cohort filter that keeps hospitalizations with a row in ``table`` matching the SQL predicate ``where``.

    Patient-level tables are matched by patient. With ``excludes`` it keeps hospitalizations with no match instead.
    With ``first_per_patient`` it then keeps only each patient's earliest hospitalization, ordered by admission time
    (nulls last) and then by numeric ID.
    """

    name: str
    where: str | None = None
    table: str = "hospitalization"
    excludes: bool = False
    first_per_patient: bool = False

    def narrow(self, cohort: DataFrame, output: OutputFolder) -> DataFrame:
        if self.where:
            join_key = TABLES[self.table].id_column
            matching_ids = (
                output.table(self.table)
                .read()
                .filter(self.where)
                .select(join_key)
                .distinct()
            )
            cohort = cohort.join(
                matching_ids, join_key, "left_anti" if self.excludes else "left_semi"
            )
        if self.first_per_patient:
            cohort = keep_first(
                cohort,
                ["patient_id"],
                ["admission_dttm", expr("bigint(hospitalization_id)")],
            )
        return cohort


FIRST_VENTILATED_ADULT_STAYS = (
    Criterion("all"),
    Criterion("adult", "age_at_admission >= 18"),
    Criterion("icu", "location_category = 'icu'", "adt"),
    Criterion("ventilated", "device_category = 'IMV'", "respiratory_support"),
    Criterion("first", first_per_patient=True),
)


def select_cohort(
    output: OutputFolder, criteria: Sequence[Criterion]
) -> list[DataFrame]:
    """Return the IDs of all hospitalizations, followed by the IDs remaining after each successive criterion."""
    steps = [
        output.table("hospitalization")
        .read()
        .select("hospitalization_id", "patient_id", "admission_dttm")
    ]
    for criterion in criteria:
        steps.append(checkpoint(criterion.narrow(steps[-1], output)))
    return steps


def export_cohort(
    output: OutputFolder,
    destination: OutputFolder,
    criteria: Sequence[Criterion],
    tables: Sequence[str] = tuple(STANDARD_TABLES),
    max_concurrent: int = 4,
) -> DataFrame:
    """Write each table's cohort rows to ``destination``, with the criteria in its metadata, and report attrition.

    The report has one row per criterion (``kind`` is ``criterion``), counting the remaining hospitalizations and
    patients and the excluded hospitalizations. It also has one row per exported table, counting its rows, distinct
    hospitalizations (or patients, for patient-level tables) and excluded rows.
    """
    if files.is_same_path(output.spark, output.path, destination.path):
        raise ValueError(
            f"Exporting to {destination.path} would replace the full tables; choose another folder."
        )
    steps = select_cohort(output, criteria)
    all_steps = reduce(
        DataFrame.unionByName,
        (ids.withColumn("step", lit(n)) for n, ids in enumerate(steps)),
    )
    step_counts = (
        all_steps.groupBy("step")
        .agg(count("*"), count_distinct("patient_id"))
        .collect()
    )
    sizes = dict.fromkeys(range(len(steps)), (0, 0)) | {
        step: counts for step, *counts in step_counts
    }
    attrition = [
        ("criterion", c.name, *sizes[n + 1], sizes[n][0] - sizes[n + 1][0])
        for n, c in enumerate(criteria)
    ]
    metadata = {
        "exported_from": output.path,
        "criteria": [asdict(criterion) for criterion in criteria],
    }

    def export_table(name: str) -> tuple:
        full_table = output.table(name)
        cohort_table = destination.table(name)
        key = TABLES[name].id_column
        cohort_table.write(
            full_table.read(steps[-1].select(key)),
            lambda folder: metadata,
            cluster_by=[key],
        )
        row_count, id_count = (
            cohort_table.read().agg(count("*"), count_distinct(key)).first()
        )
        return "table", name, row_count, id_count, full_table.read().count() - row_count

    table_stats = run_concurrently(output.spark, export_table, tables, max_concurrent)
    return create_local_dataframe(output.spark, attrition + table_stats, _REPORT_SCHEMA)


def export_study_cohort(
    spark: SparkSession,
    source: str | Sources,
    criteria: Sequence[Criterion | Mapping] = FIRST_VENTILATED_ADULT_STAYS,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the nine standard tables for a cohort and return the attrition report.

    The default cohort is each adult's first ventilated ICU admission. The full tables are first built in the shared
    scratch space, which also holds the export if no ``export_dir`` is given. Use :func:`export_cohort` for tables that
    are already written.
    """
    criteria = [
        Criterion(**criterion) if isinstance(criterion, Mapping) else criterion
        for criterion in criteria
    ]
    sources = Sources.of(spark, source)
    output = OutputFolder(spark, new_scratch_path(spark, "output"))
    required_tables = dict.fromkeys(
        [*STANDARD_TABLES, *(criterion.table for criterion in criteria)]
    )
    run_concurrently(
        spark,
        lambda name: output.build(name, sources, clustered=False),
        required_tables,
        max_concurrent=4,
    )
    return export_cohort(
        output,
        OutputFolder(spark, export_dir or new_scratch_path(spark, "cohort")),
        criteria,
    )
