"""Tests for cohort selection, export and version reports, with hand-computed results on synthetic output tables."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal
from tests.observation import get_file_mtimes
from wardloom.cli import main
from wardloom.operators.small import create_local_dataframe
from wardloom.plans.cohorts import (
    FIRST_VENTILATED_ADULT_STAYS,
    Criterion,
    export_cohort,
)
from wardloom.plans.outputs import TABLES, OutputFolder

TABLE_NAMES = ["patient", "hospitalization", "adt", "respiratory_support"]
EARLY = datetime(2031, 1, 1)
LATE = datetime(2031, 6, 1)

# Columns: patient ID, hospitalization ID, admission time, age, location category and device category.
STAYS = [
    ("1", "1", EARLY, 17, "icu", "IMV"),
    ("1", "2", None, 18, "icu", "IMV"),
    ("1", "10", LATE, 18, "icu", "IMV"),
    ("1", "9", LATE, 18, "icu", "IMV"),
    ("2", "3", EARLY, None, "icu", "IMV"),
    ("3", "4", EARLY, 50, "ICU", "IMV"),
    ("4", "5", EARLY, 50, "icu", None),
    ("5", "6", None, 90, "icu", "IMV"),
]


def write(output: OutputFolder, table_name: str, rows: list[dict]) -> None:
    schema = TABLES[table_name].schema
    output.table(table_name).write(
        create_local_dataframe(
            output.spark, [[*map(row.get, schema.names)] for row in rows], schema
        )
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = OutputFolder.under(spark, str(tmp_path_factory.mktemp("built")))
    columns = "patient_id hospitalization_id admission_dttm age_at_admission location_category device_category".split()
    stays = [dict(zip(columns, stay, strict=True)) for stay in STAYS]
    for table_name, rows in zip(
        TABLE_NAMES, [stays[3:], stays, stays * 2, stays], strict=True
    ):
        write(folder, table_name, rows)
    return folder


def test_export_applies_criteria_in_order_and_writes_all_cohort_rows(
    spark, output, tmp_path
):
    report = export_cohort(
        output,
        OutputFolder(spark, str(tmp_path)),
        FIRST_VENTILATED_ADULT_STAYS,
        TABLE_NAMES,
    )
    criterion_counts = [
        ("all", 8, 5, 0),
        ("adult", 6, 4, 2),
        ("icu", 5, 3, 1),
        ("ventilated", 4, 2, 1),
        ("first", 2, 2, 2),
    ]
    table_counts = zip(
        TABLE_NAMES, [2, 2, 4, 2], [2, 2, 2, 2], [3, 6, 12, 6], strict=True
    )
    assert_rows_equal(
        report,
        [
            *(("criterion", *row) for row in criterion_counts),
            *(("table", *row) for row in table_counts),
        ],
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "adt.parquet", columns=["hospitalization_id"]),
        [("9",), ("6",)] * 2,
    )


def test_export_keeps_schema_for_empty_cohort_and_refuses_to_overwrite_full_tables(
    spark, output, tmp_path
):
    full_tables_dir = tmp_path / output.path
    mtimes_before = get_file_mtimes(full_tables_dir)
    reject_all = [Criterion("nobody", "false")]
    report = export_cohort(
        output, OutputFolder(spark, str(tmp_path)), reject_all, ["adt"]
    )
    assert_rows_equal(
        report, [("criterion", "nobody", 0, 0, 8), ("table", "adt", 0, 0, 16)]
    )
    assert (
        pq.read_table(tmp_path / "adt.parquet").column_names
        == TABLES["adt"].schema.names
    )
    with pytest.raises(ValueError, match="would replace the full tables"):
        export_cohort(
            output,
            OutputFolder(spark, f"{full_tables_dir.as_uri()}/"),
            reject_all,
            ["adt"],
        )
    assert get_file_mtimes(full_tables_dir) == mtimes_before


def test_cli_export_reads_criteria_from_file(output, tmp_path):
    criteria = [
        {
            "name": "never ventilated",
            "table": TABLE_NAMES[-1],
            "where": "device_category = 'IMV'",
            "excludes": True,
        }
    ]
    config = {
        "source_dir": "unused",
        "output_root": output.path.rpartition("/")[0],
        "tables": {"patient": 1},
    }
    for name, content in {"criteria": criteria, "config": config}.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content))
    command = [
        "export",
        f"{tmp_path}/config.json",
        "--criteria",
        f"{tmp_path}/criteria.json",
    ]
    assert (main([*command, output.path]), main([*command, f"{tmp_path}/cohort"])) == (
        1,
        0,
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "cohort/patient.parquet", columns=["patient_id"]),
        [("4",)],
    )
