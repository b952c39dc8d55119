"""Run the pipeline end to end: optionally stage the sources, build the selected tables, and report on them."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from wardloom.concurrency import run_concurrently
from wardloom.operators.small import create_local_dataframe
from wardloom.plans.config import RunConfig
from wardloom.plans.outputs import TABLES, OutputFolder
from wardloom.scratch import new_scratch_path
from wardloom.sources import files
from wardloom.sources.catalog import COLUMNS
from wardloom.sources.drafts import is_complete_table
from wardloom.sources.mapping_files import to_mapping_rows, read_mapping_sheets
from wardloom.sources.reader import Sources
from wardloom.sources.staging import list_delivered_tables, stage_tables

log = logging.getLogger(__name__)

# Holds a run's configuration. It is written first, so a restart can tell that run's tables from older ones.
_RUN_MARKER = "_run.json"

_REPORT_SCHEMA = "table_name string, status string, row_count bigint, column_count int, id_count bigint"


@dataclass(frozen=True)
class BuildResult:
    """The result for one table: ``built``, ``kept`` (reused from the run being resumed) or ``failed``."""

    table: str
    status: str
    flaws: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None


class RunFailed(RuntimeError):
    """Raised if any build failed, after all have been attempted. ``outcomes`` holds the result for every table."""

    def __init__(self, outcomes: Sequence[BuildResult]):
        self.outcomes = outcomes
        super().__init__(
            "; ".join(
                f"{outcome.table} failed: {outcome.error}"
                for outcome in outcomes
                if outcome.error
            )
        )


def open_sources(spark: SparkSession, config: RunConfig) -> Sources:
    """Return the sources specified by ``config``."""
    sources = Sources(spark, config.source_dir, config.source_paths, clock=config.clock)
    if not config.mapping_dir:
        return sources
    sheets = read_mapping_sheets(spark, config.mapping_dir, config.mapping_layouts)
    return sources.with_frames(mapping_rows=to_mapping_rows(sheets))


def open_output(spark: SparkSession, config: RunConfig) -> OutputFolder:
    """Return the output version specified by ``config``."""
    return OutputFolder.under(
        spark, config.output_root, config.output_name, config.output_file_bytes
    )


def run_builds(
    spark: SparkSession, config: RunConfig, resume: bool = False
) -> list[BuildResult]:
    """Build and write the selected tables. They are independent, so one failure does not stop the others.

    With ``resume``, tables completed by the last run are skipped if their inputs and options are unchanged.
    """
    output = open_output(spark, config)
    marker_path = f"{output.path}/{_RUN_MARKER}"
    if not resume:
        files.write_text(
            spark, marker_path, json.dumps(asdict(config), indent=2, default=str)
        )
    run_started_at = files.get_modification_time(spark, marker_path) or 0
    if config.stage_from_csv:
        tables_to_stage = [
            table
            for table in list_delivered_tables(spark, config.csv_dir)
            if table in COLUMNS
        ]
        stage_tables(
            spark,
            config.csv_dir,
            config.source_dir,
            tables_to_stage,
            config.overwrite_staged,
        )
    sources = open_sources(spark, config)

    def is_up_to_date(name: str, options: Mapping[str, object]) -> bool:
        table = output.table(name)
        finished_at = (
            files.get_modification_time(spark, f"{table.path}/{files.SUCCESS_MARKER}")
            or -1
        )
        built_in_this_run = (
            is_complete_table(spark, table.path) and finished_at >= run_started_at
        )
        return built_in_this_run and table.record().get("recipe") == TABLES[
            name
        ].recipe(sources, options)

    def try_build(name: str) -> BuildResult:
        options = config.table_options.get(name, {})
        if resume and is_up_to_date(name, options):
            log.info("Kept %s, which is finished", name)
            return BuildResult(name, "kept", output.table(name).record()["flaws"])
        try:
            return BuildResult(
                name,
                "built",
                output.build(name, sources, config.cluster_output, **options),
            )
        except Exception as error:
            log.exception("Could not build %s; going on with the other tables", name)
            return BuildResult(name, "failed", error=error)

    outcomes = run_concurrently(
        spark, try_build, config.selected_tables, config.max_concurrent_builds
    )
    if any(outcome.error for outcome in outcomes):
        raise RunFailed(outcomes)
    return outcomes


def summarize_run(output: OutputFolder, outcomes: Sequence[BuildResult]) -> DataFrame:
    """Read back each table and count its rows, columns, and distinct hospitalizations or patients."""

    def summarize_table(outcome: BuildResult) -> DataFrame:
        df = output.table(outcome.table).read()
        id_count = count_distinct(TABLES[outcome.table].id_column)
        return df.select(
            lit(outcome.table),
            lit(outcome.status),
            count("*"),
            lit(len(df.columns)),
            id_count,
        )

    return reduce(
        DataFrame.union,
        map(summarize_table, outcomes),
        create_local_dataframe(output.spark, [], _REPORT_SCHEMA),
    )


def run_selected_builds(
    spark: SparkSession, source_dir: str, output_root: str | None = None, **settings
) -> DataFrame:
    """Build the selected tables, by default the nine standard ones, and report what was written.

    ``settings`` are passed to :class:`RunConfig`. Without ``output_root`` the output goes to the shared scratch space.
    """
    config = RunConfig(
        source_dir, output_root or new_scratch_path(spark, "output"), **settings
    )
    return summarize_run(open_output(spark, config), run_builds(spark, config))
