"""Tests that revising a mapping sheet regenerates only the tables that depend on it."""

import pyarrow.parquet as pq
import pytest

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, make_sources, to_dataframe
from tests.observation import get_file_mtimes
from wardloom.plans.outputs import TABLES, OutputFolder
from wardloom.plans.revisions import apply_revision, revised_entries
from wardloom.sources.reader import Sources
from wardloom.sources.vocabulary import Vocabulary

TABLE_NAMES = ["vitals", "adt", "position"]
RECATEGORIZED_MAPPING = {
    "sheet": "vitals",
    "itemid": h.PULSE,
    "source_name": "Pulse",
    "category": "pulse",
}


def with_mapping_rows(sources: Sources, *extra_rows: dict, without: int = 0) -> Sources:
    base_rows = [row for row in h.MAPPINGS if row.get("itemid") != without]
    return sources.with_frames(
        mapping_rows=to_dataframe(
            sources.spark, "mapping_rows", [*base_rows, *extra_rows]
        )
    )


@pytest.fixture
def sources(spark):
    events = [
        make_chart_event(h.PULSE, "80"),
        make_chart_event(h.PULSE_BY_HAND, "80"),
        make_chart_event(h.BREATHS, "12"),
        make_chart_event(h.POSITION, "Prone"),
    ]
    return make_sources(spark, chartevents=events, transfers=[{"careunit": "Ward"}] * 2)


@pytest.fixture
def output(spark, tmp_path, sources):
    folder = OutputFolder(spark, str(tmp_path))
    for table_name in TABLE_NAMES:
        folder.build(table_name, sources)
    return folder


def test_only_effective_mapping_changes_trigger_regeneration(output, sources, tmp_path):
    noop_mapping = {
        "sheet": "care_units",
        "source_name": "Ward",
        "category": "ward",
        "note": "checked again",
    }
    rejected_mapping = {
        "sheet": "care_units",
        "source_name": "Ward",
        "category": "icu",
        "decision": "UNSURE",
    }
    revised_sources = with_mapping_rows(
        sources,
        RECATEGORIZED_MAPPING,
        noop_mapping,
        rejected_mapping,
        without=h.BREATHS,
    )
    expected_changes = [
        ("heart_rate", "removed"),
        ("pulse", "added"),
        ("respiratory_rate", "removed"),
    ]
    assert_rows_equal(
        revised_entries(output, revised_sources, TABLE_NAMES).select(
            "category", "change"
        ),
        expected_changes,
    )

    mtimes_before = get_file_mtimes(tmp_path / "adt.parquet")
    unchanged_tables = [("adt", 0, "kept", 2, 0, 0), ("position", 0, "kept", 1, 0, 0)]
    assert_rows_equal(
        apply_revision(output, revised_sources, TABLE_NAMES),
        [("vitals", 2, "regenerated", 2, 2, 2), *unchanged_tables],
    )
    vitals = pq.read_table(
        tmp_path / "vitals.parquet", columns=["vital_name", "vital_category"]
    )
    assert_rows_equal(vitals, [("Pulse", "pulse"), ("Pulse by hand", "heart_rate")])
    assert_rows_equal(
        apply_revision(output, revised_sources, TABLE_NAMES),
        [("vitals", 0, "kept", 2, 0, 0), *unchanged_tables],
    )
    assert get_file_mtimes(tmp_path / "adt.parquet") == mtimes_before


def test_failed_table_keeps_previous_data_and_is_regenerated_on_retry(
    output, sources, monkeypatch
):
    revised_sources = with_mapping_rows(
        sources,
        RECATEGORIZED_MAPPING,
        {"sheet": "care_units", "source_name": "Ward", "category": "icu"},
    )
    failing_df = (
        TABLES["vitals"]
        .build(sources)
        .filter("isnull(assert_true(vital_value < 0, 'made-up fault'))")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up fault"
    ):
        patch.setitem(
            TABLES, "vitals", TABLES["vitals"]._replace(build=lambda *args: failing_df)
        )
        apply_revision(output, revised_sources, TABLE_NAMES)
    assert_rows_equal(
        output.table("vitals").read().select("vital_category"),
        [("heart_rate",), ("respiratory_rate",)],
    )
    assert_rows_equal(
        output.table("adt").read().select("location_category"), [("icu",)] * 2
    )
    assert_rows_equal(
        apply_revision(output, revised_sources, TABLE_NAMES)
        .filter("action <> 'kept'")
        .select("table_name"),
        [("vitals",)],
    )


def test_vocabulary_too_large_to_collect_records_same_build_metadata(
    spark, awkward_dir, tmp_path
):
    local_sources = Sources(spark, awkward_dir)
    distributed_sources = Sources(spark, awkward_dir, max_local_vocabulary=0)
    output = OutputFolder(spark, str(tmp_path))
    output.build("adt", distributed_sources)
    assert output.table("adt").record()["recipe"] == TABLES["adt"].recipe(
        local_sources, {}
    )
    assert (
        output.lookups_of("adt").count() == 4
        and revised_entries(output, local_sources, ["adt"]).isEmpty()
    )


@pytest.mark.parametrize("name", TABLES)
def test_each_table_declares_exactly_the_sheets_it_reads(
    spark, empty_dir, monkeypatch, name
):
    accessed_sheets = set()
    original_sheet = Vocabulary.sheet
    monkeypatch.setattr(
        Vocabulary,
        "sheet",
        lambda vocabulary, name: accessed_sheets.add(name)
        or original_sheet(vocabulary, name),
    )
    TABLES[name].build(Sources(spark, empty_dir))
    assert accessed_sheets == set(TABLES[name].sheets)
