"""Tests for config-driven runs, resuming failed runs and the CLI."""

import gzip
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import make_chart_event, write_tables
from wardloom.cli import main
from wardloom.functions.clock import LocalClock
from wardloom.jobs import JOBS
from wardloom.plans.config import RunConfig
from wardloom.plans.runner import RunFailed, open_output, run_builds

ROOT = Path(__file__).parent.parent


@pytest.fixture
def config(tmp_path):
    source_dir = write_tables(
        tmp_path / "sources",
        chartevents=[make_chart_event(h.POSITION, "Prone")],
        transfers=[{}, {}],
        admissions=[{}],
    )
    return RunConfig(
        source_dir,
        str(tmp_path / "out"),
        tables={"adt": 1, "position": 1, "patient": 0},
    )


def get_statuses(outcomes):
    return {outcome.table: outcome.status for outcome in outcomes}


def list_part_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_builds_only_enabled_tables_and_overwrites_on_rerun(spark, config):
    for _ in range(2):
        assert get_statuses(run_builds(spark, config)) == {
            "adt": "built",
            "position": "built",
        }
        assert open_output(spark, config).table("adt").read().count() == 2
    assert {
        path.name for path in Path(config.output_root).glob("format-2.0/*.parquet")
    } == {
        "adt.parquet",
        "position.parquet",
    }


@pytest.mark.parametrize("after_an_older_run", [False, True])
def test_resume_rebuilds_only_failed_tables(spark, config, caplog, after_an_older_run):
    if after_an_older_run:
        run_builds(spark, config)
    with pytest.raises(RunFailed, match="adt failed") as exc_info:
        run_builds(
            spark,
            replace(
                config, source_paths={"transfers": "/nowhere"}, max_concurrent_builds=1
            ),
        )
    assert get_statuses(exc_info.value.outcomes) == {
        "adt": "failed",
        "position": "built",
    }
    assert "Could not build adt" in caplog.text

    position_path = open_output(spark, config).table("position").path
    files_before = list_part_files(position_path)
    assert get_statuses(run_builds(spark, config, resume=True)) == {
        "adt": "built",
        "position": "kept",
    }
    assert list_part_files(position_path) == files_before


def test_resume_rebuilds_tables_with_changed_inputs_or_settings(
    spark, config, tmp_path
):
    run_builds(spark, config)
    other_source_dir = write_tables(tmp_path / "other hospital", transfers=[{}])
    new_source_config = replace(
        config, source_paths={"transfers": f"{other_source_dir}/transfers.parquet"}
    )
    assert get_statuses(run_builds(spark, new_source_config, resume=True)) == {
        "adt": "built",
        "position": "kept",
    }
    assert open_output(spark, config).table("adt").read().count() == 1
    new_timezone_config = replace(
        new_source_config, clock=LocalClock("Europe/Berlin", 1)
    )
    assert get_statuses(run_builds(spark, new_timezone_config, resume=True)) == {
        "adt": "built",
        "position": "built",
    }


def test_failed_rebuild_preserves_previous_output(spark, config, tmp_path):
    config = replace(config, tables={"patient": 1})
    run_builds(spark, config)
    with pytest.raises(RunFailed, match="occurs 2 times"):
        run_builds(
            spark,
            replace(
                config, source_dir=write_tables(tmp_path / "faulty", patients=[{}, {}])
            ),
        )
    assert open_output(spark, config).table("patient").read().count() == 1


def test_config_is_validated_on_construction():
    with pytest.raises(ValueError, match="vitalz"):
        RunConfig("in", "out", tables={"vitalz": 1})
    with pytest.raises(ValueError, match="csv_dir"):
        RunConfig("in", "out", stage_from_csv=True)
    assert len(RunConfig.from_file(ROOT / "config.example.json").selected_tables) == 9


def write_config(path: Path, **settings) -> str:
    path.write_text(json.dumps(settings, default=str))
    return str(path)


def test_cli_builds_and_validates_table_from_csv(spark, tmp_path, capsys):
    (tmp_path / "csv/hosp").mkdir(parents=True)
    (tmp_path / "csv/hosp/transfers.csv.gz").write_bytes(
        gzip.compress(
            b"transfer_id,eventtype,subject_id,hadm_id,careunit,intime,outtime\n1,,1,2,East,2031-07-01 12:00:00,\n"
        )
    )
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets/units.csv").write_text("unit,kind\nEast,ward\nEast,icu\n")
    config_path = write_config(
        tmp_path / "config.json",
        csv_dir=tmp_path / "csv",
        stage_from_csv=True,
        source_dir=tmp_path / "staged",
        mapping_dir=tmp_path / "sheets",
        mapping_layouts={
            "care_units": {
                "file": "units.csv",
                "headers": {"source_name": "unit", "category": "kind"},
            }
        },
        clock={"zone": "Europe/Berlin", "standard_offset_hours": 1},
        output_root=tmp_path / "out",
        output_name="july",
        tables={"adt": 1},
    )
    assert main(["build", config_path]) == 0
    (row,) = pq.read_table(tmp_path / "out/july/adt.parquet").to_pylist()
    assert (row["location_category"], row["in_dttm"].isoformat()) == (
        "icu",
        "2031-07-01T10:00:00+00:00",
    )
    assert main(["validate", config_path]) == 0
    assert "in_order" in capsys.readouterr().out
    assert main(["run", "build_adt", config_path, "--to", str(tmp_path / "again")]) == 0
    assert pq.read_table(tmp_path / "again").to_pylist() == [row]


def test_cli_updates_and_diffs_outputs(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "sources",
        chartevents=[make_chart_event(h.PULSE, "80")],
        patients=[{}],
    )
    config_paths = {
        name: write_config(
            tmp_path / f"{name}.json",
            source_dir=source_dir,
            output_root=tmp_path / "out",
            output_name=name,
            tables={"vitals": 1, "patient": 1},
        )
        for name in ("old", "new")
    }
    assert [main(["build", config_path]) for config_path in config_paths.values()] == [
        0,
        0,
    ]
    (tmp_path / "delivery").mkdir()
    assert main(["update", config_paths["new"], str(tmp_path / "delivery")]) == 1
    pq.write_table(
        h.to_arrow("chartevents", [make_chart_event(h.PULSE, "fast")]),
        tmp_path / "delivery/chartevents.parquet",
    )
    pq.write_table(
        h.to_arrow("admissions", [{"race": "ASIAN"}]),
        tmp_path / "delivery/admissions.parquet",
    )
    assert main(["update", config_paths["new"], str(tmp_path / "delivery")]) == 0

    assert pq.read_table(tmp_path / "out/new/patient.parquet")[
        "race_category"
    ].to_pylist() == ["Asian"]
    assert (
        main(
            [
                "diff",
                str(tmp_path / "out"),
                "old",
                "new",
                "vitals",
                "--to",
                str(tmp_path / "diff"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "diff", columns=["vital_value", "change"]),
        [(None, "added")],
    )
    assert main(["validate", config_paths["new"]]) == 1


def test_cli_previews_and_applies_mapping_revision(spark, tmp_path):
    source_dir = write_tables(tmp_path / "sources", transfers=[{"careunit": "Ward"}])
    dirs = {
        "source_dir": source_dir,
        "mapping_dir": tmp_path / "sheets",
        "output_root": tmp_path / "out",
    }
    config_path = write_config(tmp_path / "c.json", **dirs, tables={"adt": 1})
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets/care_units.csv").write_text("source_name,category\nWard,ward\n")
    assert (main(["revise", config_path]), main(["build", config_path])) == (1, 0)
    (tmp_path / "sheets/care_units.csv").write_text(
        "source_name,category\nWard,ward\nWard,icu\n"
    )
    for options, category in [(["--dry-run"], "ward"), ([], "icu")]:
        assert main(["revise", config_path, *options]) == 0
        assert pq.read_table(tmp_path / "out/format-2.0/adt.parquet")[
            "location_category"
        ].to_pylist() == [category]


def test_cli_exits_nonzero_on_failed_build(spark, tmp_path):
    config_path = write_config(
        tmp_path / "c.json",
        source_dir=tmp_path,
        output_root=tmp_path / "out",
        tables={"adt": 1},
    )
    assert main(["build", config_path]) == 1


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    options = [
        "--option",
        'keywords=["Pain-B", "pain"]',
        "--option",
        "column=abbreviation",
    ]
    args = [
        "run",
        "search_items",
        awkward_dir,
        *options,
        "--option",
        "case_sensitive=true",
    ]
    assert main([*args, "--to", str(tmp_path / "hits")]) == 0
    assert pq.read_table(tmp_path / "hits")["label"].to_pylist() == ["Pain-Body"]


def test_cli_runs_streaming_job(spark, config, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    pq.write_table(
        h.to_arrow("chartevents", [make_chart_event(h.POSITION, "Supine")]),
        tmp_path / "feed/first.parquet",
    )
    feed_args = ["--feed", f"chartevents={tmp_path / 'feed'}"]
    assert (
        main(
            [
                "stream",
                "position",
                config.source_dir,
                str(tmp_path / "live"),
                *feed_args,
            ]
        )
        == 0
    )
    assert "not_prone" in capsys.readouterr().out


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    assert [
        name
        for name in JOBS
        if f"  {name}: " not in listing or f"`{name}`" not in readme
    ] == []
