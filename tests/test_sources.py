"""Tests for locating, reading and staging source tables."""

import gzip
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, rand

from tests.comparison import assert_rows_equal, to_tuples
from tests.hospital import (
    MISROUTED_SIGN,
    PULSE,
    UNLISTED_SIGN,
    make_chart_event,
    make_sources,
    to_arrow,
    to_dataframe,
    write_tables,
)
from tests.observation import get_file_mtimes
from wardloom.plans.outputs import TABLES
from wardloom.quality.source_files import source_file_audit
from wardloom.scratch import get_scratch_dir
from wardloom.sources import files
from wardloom.sources.catalog import COLUMNS, get_schema_ddl
from wardloom.sources.events import read_routed_events
from wardloom.sources.footers import find_missing_columns
from wardloom.sources.mapping_files import SheetLayout, read_mapping_sheets
from wardloom.sources.reader import Sources
from wardloom.sources.staging import read_or_stage, stage_table, stage_tables


def write_delivery_file(base_dir: Path, relative_path: str, text: str) -> str:
    (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / relative_path).write_bytes(gzip.compress(text.encode()))
    return str(base_dir)


def test_finds_tables_in_module_dirs_and_reads_nan_as_null(spark, tmp_path):
    write_tables(tmp_path / "icu", chartevents=[make_chart_event(PULSE, "NaN")])
    sources = Sources(spark, str(tmp_path))
    assert_rows_equal(
        sources["chartevents"].select("value", "valuenum"), [("NaN", None)]
    )
    with pytest.raises(FileNotFoundError, match="hosp/patients.parquet"):
        sources["patients"]
    with pytest.raises(ValueError, match="Unknown source table"):
        sources["charts"]


def test_missing_column_raises_unless_optional(spark, tmp_path):
    pq.write_table(
        to_arrow("labevents", [{}]).drop_columns("storetime"),
        tmp_path / "labevents.parquet",
    )
    pq.write_to_dataset(
        to_arrow("d_items", [{}]).drop_columns("fluid"),
        tmp_path / "d_items.parquet",
        ["linksto"],
    )
    with pytest.raises(
        ValueError, match=r"'labevents' .* lacks the columns \['storetime'\]"
    ):
        Sources(spark, str(tmp_path))["labevents"]
    assert Sources(spark, str(tmp_path))["d_items"].first().fluid is None


@pytest.mark.parametrize("n_sound", [1, 100])
def test_detects_column_missing_from_any_file(spark, tmp_path, monkeypatch, n_sound):
    partition_dir = tmp_path / "a b%20+c" / "itemid=1"
    columns = [name for name in COLUMNS["labevents"] if name != "itemid"]
    partition_dir.mkdir(parents=True)
    valid_table = to_arrow("labevents", [{}]).select(columns)
    for i in range(n_sound):
        pq.write_table(
            valid_table.rename_columns([name.upper() for name in columns]),
            partition_dir / f"{i}.parquet",
        )
    for name in columns:
        pq.write_table(
            valid_table.drop_columns(name), partition_dir / f"{name}.parquet"
        )

    monkeypatch.setattr(
        files, "read_footer", driver_read_spy := Mock(wraps=files.read_footer)
    )
    incomplete_files = find_missing_columns(
        spark.read.schema(get_schema_ddl("labevents")).parquet(
            str(partition_dir.parent)
        ),
        COLUMNS["labevents"],
    )
    assert sorted((Path(file).stem, missing) for file, missing in incomplete_files) == [
        (name, [name]) for name in sorted(columns)
    ]
    assert driver_read_spy.call_count <= len(columns) + 1


def test_validates_schema_of_files_only_spark_can_open(spark, tmp_path):
    for i in range(40):
        arrow_table = to_arrow("labevents", [{}]).drop_columns(["comments"] * (i == 17))
        pq.write_table(arrow_table, tmp_path / f"{i}.parquet")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.ward.link./labevents.parquet", tmp_path.as_uri()
    )
    with pytest.raises(
        ValueError, match=r"viewfs:.*/17.parquet lacks the columns \['comments'\]"
    ):
        Sources(spark, "viewfs://ward")["labevents"]


@pytest.mark.parametrize("faulty", [0, 1])
def test_schema_error_names_file_and_missing_column(spark, tmp_path, faulty):
    for itemid in (0, 1):
        arrow_table = to_arrow("labevents", [{"itemid": itemid}]).drop_columns(
            ["storetime"] * (itemid == faulty)
        )
        pq.write_to_dataset(arrow_table, tmp_path / "labevents.parquet", ["itemid"])
    with pytest.raises(
        ValueError, match=rf"itemid={faulty}/.* lacks the columns \['storetime'\]"
    ):
        Sources(spark, str(tmp_path))["labevents"]


def test_audit_distinguishes_missing_from_all_null_columns_per_file(spark, tmp_path):
    (table_dir := tmp_path / "a b%20+c/patients.parquet").mkdir(parents=True)
    tables_by_file = {
        "full": to_arrow("patients", [{"gender": "F"}, {}]),
        "blank": to_arrow("patients", [{}]),
        "short": to_arrow("patients", [{}] * 3).drop_columns("gender"),
    }
    for name, arrow_table in tables_by_file.items():
        pq.write_table(arrow_table, table_dir / name)
    audit_df = source_file_audit(spark, str(table_dir.parent)).filter(
        "column_name = 'gender'"
    )
    expected = [
        ("full", "filled", 2, 1),
        ("blank", "empty", 1, 1),
        ("short", "missing", 3, 3),
    ]
    assert_rows_equal(
        audit_df,
        [
            ("patients", f"file://{table_dir / name}", "gender", *stats)
            for name, *stats in expected
        ],
    )


def test_lab_dictionary_is_merged_into_main_dictionary(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, d_items=[{"itemid": 1, "label": "main", "linksto": "chartevents"}]
    )
    lab_items = [{"itemid": 1, "label": "rival"}, {"itemid": 2, "label": "lab"}]
    pq.write_table(to_arrow("d_labitems", lab_items), tmp_path / "d_labitems.parquet")
    dictionary_df = Sources(spark, source_dir).dictionary.select(
        "itemid", "label", "linksto"
    )
    assert_rows_equal(
        dictionary_df, [(1, "main", "chartevents"), (2, "lab", "labevents")]
    )


def test_reads_only_routed_events(spark):
    itemids = [PULSE, UNLISTED_SIGN, MISROUTED_SIGN]
    sources = make_sources(
        spark, chartevents=[make_chart_event(itemid, "1") for itemid in itemids]
    )
    assert_rows_equal(
        read_routed_events(sources, "chartevents", itemids, name="label").select(
            "itemid", "name"
        ),
        [(PULSE, "Pulse")],
    )


@pytest.mark.parametrize("max_local_vocabulary", [0, 100])
def test_last_accepted_mapping_row_takes_precedence(spark, max_local_vocabulary):
    records = [
        ("vitals", 1, "first", None),
        ("vitals", 1, "corrected", None),
        ("vitals", 1, "rejected", "UNSURE"),
        ("vitals", 2, "special", "SPECIAL CASE"),
        ("vitals", 3, "NO MAPPING", None),
        ("vitals", None, "footer", None),
        ("medications", 2, "special", "SPECIAL CASE"),
        ("labs", 1, "tentative", "UNSURE"),
        ("labs", 2, "undecided", None),
    ]
    rows = [
        dict(zip(("sheet", "itemid", "category", "decision"), record, strict=True))
        for record in records
    ]
    sources = Sources(spark, max_local_vocabulary=max_local_vocabulary)
    vocabulary = sources.with_frames(
        mapping_rows=to_dataframe(spark, "mapping_rows", rows).orderBy(rand(0))
    ).vocabulary

    def collect_mapping(sheet):
        return dict(
            to_tuples(
                sheet.attach(
                    sheet.restrict(spark.range(5), "id"), "id", category="category"
                )
            )
        )

    assert collect_mapping(vocabulary.sheet("vitals")) == {1: "corrected", 3: None}
    assert collect_mapping(vocabulary.sheet("medications")) == {2: "special"}
    assert collect_mapping(vocabulary.sheet("labs")) == {1: "tentative"}
    assert collect_mapping(vocabulary.only(vitals=["corrected"]).sheet("vitals")) == {
        1: "corrected"
    }
    assert collect_mapping(vocabulary.only(vitals=["first"]).sheet("vitals")) == {}


@pytest.mark.parametrize(
    "table",
    ["patient", "vitals", "labs", "respiratory_support", "medication_admin_continuous"],
)
def test_distributed_vocabulary_matches_driver_local_vocabulary(
    spark, awkward_dir, table
):
    build = TABLES[table].build
    assert_rows_equal(
        build(Sources(spark, awkward_dir, max_local_vocabulary=0)),
        to_tuples(build(Sources(spark, awkward_dir))),
    )


@pytest.mark.parametrize("categories", [["map"], ["temp_c", "heart_rate"]])
def test_filtering_sources_matches_filtering_output(spark, awkward_dir, categories):
    sources = Sources(spark, awkward_dir)
    build = TABLES["vitals"].build
    filtered_df = build(sources).filter(col("vital_category").isin(categories))
    assert_rows_equal(build(sources.only(vitals=categories)), to_tuples(filtered_df))


@pytest.mark.parametrize(("start", "line_end"), [("", "\n"), ("\ufeff", "\r\n")])
def test_staging_preserves_values(spark, tmp_path, start, line_end):
    # Synthetic input with an undeclared column, reordered columns and CSV parsing edge cases.
    records = [
        'comments,labevent_id,specimen,charttime,"valuenum"',
        '"a, ""quoted\0""\r\nline\n\nand é",1,007,2031-03-09 02:30:00,1e-05',
        "# ends in \\,2,,2031-11-02 01:30:00.25,",
        " NULL ,3,NULL,,-0.1",
        ",4,,,",
    ]
    csv_dir = write_delivery_file(
        tmp_path, "hosp/labevents.csv.gz", start + line_end.join([*records, ""])
    )
    staged_df = stage_table(spark, csv_dir, str(tmp_path / "staged"), "labevents")
    expected = [
        (
            1,
            'a, "quoted\0"\r\nline\n\nand é',
            datetime(2031, 3, 9, 2, 30),
            0.00001,
            "007",
        ),
        (2, "# ends in \\", datetime(2031, 11, 2, 1, 30, 0, 250_000), None, None),
        (3, " NULL ", None, -0.1, "NULL"),
        (4, None, None, None, None),
    ]
    assert_rows_equal(
        staged_df.select(
            "labevent_id", "comments", "charttime", "valuenum", "specimen"
        ),
        expected,
    )


def test_infers_first_type_matching_all_values_of_undeclared_column(spark, tmp_path):
    cases = [
        (["0", "+7", ""], "bigint"),
        (["1", "9223372036854775808", "2"], "double"),
        (["0.5", "-.5e3", "1."], "double"),
        (["2031-03-09 02:30:00", "", "2031-11-02 01:30:00.25"], "timestamp_ntz"),
        (["2031-03-09 02:30:00", "2031-02-30 00:00:00", ""], "string"),
        *(
            (["1", "2", invalid_number], "string")
            for invalid_number in (
                "007",
                "-01.5",
                " 3",
                "NaN",
                "1e999",
                "12d",
                "2031-03-09",
            )
        ),
        (["", "", ""], "string"),
    ]
    columns = [[f"c.{i}", *values] for i, (values, _) in enumerate(cases)]
    csv_dir = write_delivery_file(
        tmp_path, "omr.csv.gz", "\n".join(map(",".join, zip(*columns, strict=True)))
    )
    staged_df = stage_table(spark, csv_dir, str(tmp_path / "staged"), "omr")
    assert [dtype for _, dtype in staged_df.dtypes] == [dtype for _, dtype in cases]
    assert sorted(staged_df.toArrow()["c.2"].to_pylist()) == [-500.0, 0.5, 1.0]


@pytest.mark.parametrize("header", ["subject_id,gender", "subject_id,undeclared"])
def test_staging_decompresses_once_and_cleans_up_spool(spark, tmp_path, header):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Pad with empty gzip members so the file is far larger than any data derived from its rows.
    parts = [f"{header}\n" + "1,7\n" * 100_000, *[""] * 200_000, "2,8\n"]
    gzip_members = {part: gzip.compress(part.encode()) for part in set(parts)}
    file_size = (tmp_path / "patients.csv.gz").write_bytes(
        b"".join(map(gzip_members.get, parts))
    )
    scratch_dir = Path(get_scratch_dir(spark).removeprefix("file:"))
    bytes_before = get_bytes_read()
    spools_before = set(scratch_dir.glob("spool-*"))
    staged_df = stage_table(spark, str(tmp_path), str(tmp_path / "staged"), "patients")
    assert file_size <= get_bytes_read() - bytes_before < 1.5 * file_size
    assert (
        staged_df.count() == 100_001
        and set(scratch_dir.glob("spool-*")) == spools_before
    )


def test_staging_splits_skewed_item_across_files(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    csv_dir = write_delivery_file(
        tmp_path, "icu/chartevents.csv.gz", "itemid,hadm_id\n" + "7,1\n" * 4000
    )
    staged_df = stage_table(spark, csv_dir, str(tmp_path / "staged"), "chartevents")
    assert (
        max(
            row["count"]
            for row in staged_df.groupBy("_metadata.file_name").count().collect()
        )
        < 2000
    )


def test_staging_colocates_adjacent_rows_of_an_item(spark, spark_settings, tmp_path):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    csv_body = "".join(f"7,{i // 40}\n" for i in range(4000))
    source_dir = write_delivery_file(
        tmp_path, "icu/chartevents.csv.gz", "itemid,hadm_id\n" + csv_body
    )
    (loaded,) = read_or_stage(spark, source_dir, ["chartevents"])
    assert loaded.rows.select("hadm_id", "_metadata.file_name").distinct().count() < 125
    assert_rows_equal(loaded.rows, [(7, i // 40) for i in range(4000)])


def test_external_parquet_takes_precedence_and_is_never_overwritten(
    spark, tmp_path, caplog
):
    pq.write_to_dataset(
        to_arrow("patients", [{}] * 3),
        tmp_path / "patients.parquet",
        basename_template="part-{i}",
    )
    write_delivery_file(tmp_path, "hosp/patients.csv.gz", "subject_id\n1\n")
    source_dir = write_delivery_file(tmp_path, "icu/icustays.csv.gz", "stay_id\n1\n2\n")
    mtimes_before = get_file_mtimes(tmp_path)

    def load(*tables, **options):
        return [
            (origin, df and df.count())
            for _, origin, df in read_or_stage(spark, source_dir, tables, **options)
        ]

    with pytest.raises(FileNotFoundError, match="'icustays' is not in .* as parquet"):
        load("icustays", demand="parquet")
    assert load("transfers", "patients", "icustays") == [
        ("missing", None),
        ("parquet", 3),
        ("csv", 2),
    ]
    assert "transfers" in caplog.text
    assert load("icustays") == [("parquet", 2)] and load("patients", demand="csv") == [
        ("csv", 1)
    ]
    with pytest.raises(FileExistsError):
        stage_table(spark, source_dir, source_dir, "patients")
    assert_rows_equal(
        stage_tables(spark, source_dir, source_dir).select("action"), [("skipped",)] * 2
    )
    assert get_file_mtimes(tmp_path / "patients.parquet") == mtimes_before


@pytest.mark.parametrize("bad_row", ["one,M", "1", "1,M,surplus"])
def test_staging_fails_on_malformed_row(spark, tmp_path, bad_row):
    csv_dir = write_delivery_file(
        tmp_path, "hosp/patients.csv.gz", f"subject_id,gender\n{bad_row}\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        stage_table(spark, csv_dir, str(tmp_path / "staged"), "patients")
    assert not (tmp_path / "staged/patients.parquet/_SUCCESS").exists()


def test_staging_skips_complete_tables_and_restages_partial_writes(spark, tmp_path):
    write_delivery_file(tmp_path, "hosp/patients.csv.gz", "subject_id,gender\n1,F\n")
    write_delivery_file(
        tmp_path, "icu/caregivers.csv.gz/part-0.csv.gz", "caregiver_id\n01\n"
    )
    csv_dir = write_delivery_file(
        tmp_path, "icu/caregivers.csv.gz/part-1.csv.gz", "caregiver_id\n02\n"
    )
    staging_dir = tmp_path / "staged"
    assert stage_table(spark, csv_dir, str(staging_dir), "patients").count() == 1
    mtimes_before = get_file_mtimes(staging_dir)
    (staging_dir / "caregivers.parquet/_temporary").mkdir(parents=True)
    (staging_dir / "caregivers.parquet/part-0.parquet").write_text("cut short")
    with pytest.raises(FileNotFoundError, match="half written"):
        Sources(spark, str(staging_dir))["caregivers"]

    def run_staging(**options):
        return to_tuples(
            stage_tables(spark, csv_dir, str(staging_dir), **options).select(
                "table_name", "action", "row_count"
            )
        )

    assert run_staging() == [("patients", "skipped", 1), ("caregivers", "staged", 2)]
    with pytest.raises(FileExistsError):
        stage_table(spark, csv_dir, str(staging_dir), "patients")
    with pytest.raises(ValueError, match="Unknown source table"):
        run_staging(tables=["patients", "nurses"], overwrite=True)
    assert get_file_mtimes(staging_dir / "patients.parquet") == mtimes_before
    assert run_staging(overwrite=True) == [
        ("patients", "staged", 1),
        ("caregivers", "staged", 2),
    ]


@pytest.mark.parametrize("in_one_list", [False, True])
def test_restages_table_after_interrupted_commit(spark, tmp_path, in_one_list):
    csv_dir = write_delivery_file(
        tmp_path, "hosp/patients.csv.gz", "subject_id,gender\n1,F\n2,\n"
    )
    staging_dir = tmp_path / "staged"
    draft_path = f"{staging_dir}/_drafts/patients.parquet"
    table_path = f"{staging_dir}/patients.parquet"
    pending_moves = [(f"{draft_path}-stopped", table_path)]
    files.write_text(
        spark,
        f"{draft_path}-journal",
        json.dumps(pending_moves if in_one_list else [[], pending_moves]) + "\n",
    )
    # Simulate a truncated Parquet file.
    files.write_text(spark, f"{table_path}/part-0.parquet", "PAR1")
    for action in ("staged", "skipped"):
        assert_rows_equal(
            stage_tables(spark, csv_dir, str(staging_dir)),
            [("patients", "hosp", action, 2, 1)],
        )


def test_restages_partially_written_table_after_failed_retry(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    draft_path = f"{staging_dir}/_drafts/transfers.parquet"
    table_path = f"{staging_dir}/transfers.parquet"
    # The truncated file and the malformed ID are synthetic test data.
    files.write_text(
        spark,
        f"{draft_path}-journal",
        json.dumps([(f"{draft_path}-stopped", table_path)]) + "\n",
    )
    files.write_text(spark, f"{table_path}/part-0.parquet", "PAR1")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        stage_tables(
            spark,
            write_delivery_file(
                tmp_path, "hosp/transfers.csv.gz", "transfer_id\nseven\n"
            ),
            str(staging_dir),
        )
    assert files.list_names(spark, f"{staging_dir}/_drafts") == [
        "transfers.parquet-journal"
    ]
    report_df = stage_tables(
        spark,
        write_delivery_file(tmp_path, "hosp/transfers.csv.gz", "transfer_id\n7\n"),
        str(staging_dir),
    )
    assert_rows_equal(report_df, [("transfers", "hosp", "staged", 1, 0)])


def test_mapping_sheets_preserve_row_order_and_irregular_values(spark, tmp_path):
    (tmp_path / "vitals.csv").write_text(
        'category,itemid,note,category\nsbp,7.0,"two\nlines, ""quoted""",x\n dbp ,7,,x\n,,,x\n,reviewed in May\n'
    )
    (tmp_path / "our units + wards.csv").write_bytes(
        "\ufeffunit,count,kind\r\nEast,5,icu\r\n".encode()
    )
    (tmp_path / "notes.txt").write_text("not a sheet")
    layouts = {
        "care_units": SheetLayout(
            "our units + wards.csv", {"source_name": "unit", "category": "kind"}
        )
    }
    expected = [
        ("vitals", 1, 7, None, "sbp", None, None, 'two\nlines, "quoted"'),
        ("vitals", 2, 7, None, " dbp ", None, None, None),
        ("vitals", 3, None, None, None, None, None, None),
        ("vitals", 4, None, None, None, None, None, None),
        ("care_units", 1, None, "East", "icu", None, None, None),
    ]
    assert_rows_equal(read_mapping_sheets(spark, str(tmp_path), layouts), expected)


def test_reads_wide_sheet_with_blank_columns_and_multiline_cells(spark, tmp_path):
    blank_columns = "," * 70
    lines = [
        f"itemid{blank_columns}decision,note",
        f'7{blank_columns}NO MAPPING,"one\r\ntwo"',
        "",
        f'8{blank_columns}"",a 5" tube',
    ]
    (tmp_path / "vitals.csv").write_bytes("\r\n".join(lines).encode())
    mapping_df = read_mapping_sheets(spark, str(tmp_path)).select(
        "row_in_sheet", "itemid", "decision", "note"
    )
    assert_rows_equal(
        mapping_df, [(1, 7, "NO MAPPING", "one\r\ntwo"), (2, 8, None, 'a 5" tube')]
    )


def test_scratch_dir_falls_back_to_local_dir_only_in_local_mode():
    def make_fake_session(master, **settings):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_scratch_dir(
            make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    assert Path(get_scratch_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_fake_session("yarn"))
