"""The command line. Every command returns its exit status."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardloom.jobs import JOBS, JOBS_BY_TOPIC, get_job_summary
from wardloom.plans.cohorts import (
    FIRST_VENTILATED_ADULT_STAYS,
    Criterion,
    export_cohort,
)
from wardloom.plans.config import RunConfig
from wardloom.plans.incremental import DELIVERABLE_TABLES, apply_delivery
from wardloom.plans.outputs import STANDARD_TABLES, TABLES, OutputFolder
from wardloom.plans.revisions import apply_revision, revised_entries
from wardloom.plans.runner import (
    RunFailed,
    summarize_run,
    open_output,
    open_sources,
    run_builds,
)
from wardloom.plans.versions import diff_versions
from wardloom.quality.validation import validate_tables
from wardloom.scratch import checkpoint
from wardloom.session import build_session
from wardloom.sources.reader import Sources
from wardloom.sources.staging import stage_tables
from wardloom.streaming.feeds import read_source_stream
from wardloom.streaming.live_tables import STREAMING_TABLES

log = logging.getLogger(__name__)


def _build(args: argparse.Namespace) -> int:
    """Build the tables that a configuration selects."""
    spark = build_session()
    try:
        outcomes = run_builds(spark, args.config, resume=args.resume)
    except RunFailed as failure:
        log.error("%s. Run again with --resume to build only what is missing.", failure)
        return 1
    return _output_result(
        summarize_run(open_output(spark, args.config), outcomes), args
    )


def _validate(args: argparse.Namespace) -> int:
    """Check the written tables against their rules; fails if any rule does."""
    spark = build_session()
    output = open_output(spark, args.config)
    tables = {
        name: output.table(name).read()
        for name in args.config.selected_tables
        if name in STANDARD_TABLES
    }
    report = checkpoint(
        validate_tables(tables, open_sources(spark, args.config).vocabulary)
    )
    _output_result(report.orderBy("passed", "table_name"), args)
    return 0 if report.filter("NOT passed").isEmpty() else 1


def _stage(args: argparse.Namespace) -> int:
    """Stage a gzip CSV delivery as Parquet."""
    report = stage_tables(
        build_session(), args.csv_dir, args.source_dir, args.tables, args.overwrite
    )
    return _output_result(report, args)


def _update(args: argparse.Namespace) -> int:
    """Bring the written tables up to date with a delivery of new source rows."""
    spark = build_session()
    delivered = Sources(spark, args.delivery_dir)
    delivery = {
        table: delivered[table] for table in DELIVERABLE_TABLES if table in delivered
    }
    sources = open_sources(spark, args.config)
    output = open_output(spark, args.config)
    try:
        apply_delivery(
            output, sources, delivery, args.config.selected_tables, args.name
        )
    except (FileNotFoundError, ValueError) as refusal:
        log.error("%s was not applied: %s", args.delivery_dir, refusal)
        return 1
    return 0


def _revise(args: argparse.Namespace) -> int:
    """Regenerate the written tables whose mapping sheets were revised."""
    spark = build_session()
    job = revised_entries if args.dry_run else apply_revision
    try:
        report = job(
            open_output(spark, args.config),
            open_sources(spark, args.config),
            args.config.selected_tables,
        )
    except (FileNotFoundError, ValueError) as refusal:
        log.error("The revision was not applied: %s", refusal)
        return 1
    return _output_result(report, args)


def _export(args: argparse.Namespace) -> int:
    """Write the rows of a study cohort from every written table."""
    output = open_output(build_session(), args.config)
    export = OutputFolder(output.spark, args.export_dir, output.file_bytes)
    try:
        report = export_cohort(
            output, export, args.criteria, args.config.selected_tables
        )
    except (FileNotFoundError, ValueError) as refusal:
        log.error("The cohort was not exported: %s", refusal)
        return 1
    return _output_result(report, args)


def _diff(args: argparse.Namespace) -> int:
    """List the rows of a table that differ between two output versions."""
    return _output_result(
        diff_versions(
            build_session(), args.output_root, args.table, args.old_name, args.new_name
        ),
        args,
    )


def _run(args: argparse.Namespace) -> int:
    """Run one job on the source tables."""
    spark = build_session()
    options = {name: _parse_json_or_text(value) for name, value in args.option}
    return _output_result(
        JOBS[args.job](spark, _resolve_sources(spark, args.source), **options), args
    )


def _jobs(args: argparse.Namespace) -> int:
    """List the jobs that can be run."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(
            topic,
            *(f"  {name}: {get_job_summary(job)}" for name, job in jobs.items()),
            sep="\n",
        )
    return 0


def _stream(args: argparse.Namespace) -> int:
    """Keep a table current from folders in which event files arrive."""
    spark = build_session()
    feeds = {
        table: read_source_stream(spark, table, folder, args.max_files_per_batch)
        for table, folder in args.feed
    }
    live = STREAMING_TABLES[args.table](
        _resolve_sources(spark, args.source).with_frames(**feeds)
    )
    live.start(args.table_dir, args.every, args.state_partitions).awaitTermination()
    return _output_result(live.read(args.table_dir), args)


def _resolve_sources(spark: SparkSession, source: RunConfig | str) -> Sources:
    return (
        open_sources(spark, source)
        if isinstance(source, RunConfig)
        else Sources(spark, source)
    )


def _output_result(rows: DataFrame, args: argparse.Namespace) -> int:
    if args.to:
        rows.write.parquet(args.to)
    else:
        rows.show(args.show, truncate=60)
    return 0


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _config_file(path: str) -> RunConfig:
    try:
        return RunConfig.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _criteria_file(path: str) -> list[Criterion]:
    try:
        return [
            Criterion(**criterion)
            for criterion in json.loads(Path(path).read_text(encoding="utf-8"))
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _config_or_folder(path: str) -> RunConfig | str:
    return _config_file(path) if path.endswith(".json") else path


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardloom", description="Harmonize hospital and intensive-care records."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, *positionals: str, has_result: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        for name in positionals:
            sub.add_argument(name, type=_config_file if name == "config" else str)
        if has_result:
            sub.add_argument(
                "--to",
                metavar="PATH",
                help="write the whole result to this new Parquet folder",
            )
            sub.add_argument(
                "--show",
                metavar="N",
                type=int,
                default=60,
                help="otherwise print this many rows",
            )
        return sub

    build = command(_build, "config")
    build.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last run finished",
    )
    command(_validate, "config")
    stage = command(_stage, "csv_dir", "source_dir")
    stage.add_argument("--tables", nargs="+", help="default: all that were delivered")
    stage.add_argument(
        "--overwrite", action="store_true", help="also redo the finished tables"
    )
    update = command(_update, "config", "delivery_dir", has_result=False)
    update.add_argument(
        "--name", help="tells this delivery from another with the same rows"
    )
    command(_revise, "config").add_argument(
        "--dry-run", action="store_true", help="only list the changed entries"
    )
    export = command(_export, "config", "export_dir")
    export.add_argument(
        "--criteria",
        type=_criteria_file,
        default=FIRST_VENTILATED_ADULT_STAYS,
        metavar="JSON_FILE",
    )
    command(_diff, "output_root", "old_name", "new_name").add_argument(
        "table", choices=TABLES
    )
    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "source",
        type=_config_or_folder,
        help="a folder of source tables, or a .json configuration",
    )
    run.add_argument(
        "--option", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    command(_jobs, has_result=False)
    stream = command(_stream)
    stream.add_argument("table", choices=STREAMING_TABLES)
    stream.add_argument(
        "source",
        type=_config_or_folder,
        help="as for run; supplies the dictionary and the mappings",
    )
    stream.add_argument("table_dir", help="where the table and its progress are kept")
    stream.add_argument(
        "--feed",
        type=_assignment,
        action="append",
        required=True,
        metavar="TABLE=FOLDER",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: stop when drained",
    )
    stream.add_argument("--max-files-per-batch", type=int, metavar="N")
    stream.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="only the first start can set this",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _create_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardloom").setLevel(logging.INFO)
    return args.handler(args)
