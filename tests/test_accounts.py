"""Tests for source extracts, load summaries and column profiles, using synthetic records and hand-computed results."""

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_sources
from wardloom.discovery.columns import profile_columns
from wardloom.discovery.search import search_lab_items
from wardloom.operators.small import create_local_dataframe
from wardloom.sources.extracts import extract_lab_events
from wardloom.sources.staging import LoadedTable, summarize_loaded_tables


def test_extracts_lab_events_by_keyword_item_id_or_search_result(spark):
    lab_events = [
        {"itemid": itemid, "comments": "140"} for itemid in (h.SODIUM, h.LACTATE, 79999)
    ]
    sources = make_sources(
        spark, labevents=[*lab_events, {"itemid": h.SODIUM, "hadm_id": None}]
    )

    def extract_events(**options):
        return extract_lab_events(spark, sources, **options).select(
            "labevent_id", "valuenum", "label", "lab_category"
        )

    assert_rows_equal(
        extract_events(keywords=["SOD", "ium"]), [(1, None, "Sodium", "sodium")]
    )
    assert_rows_equal(extract_events(items=[79999, 79999]), [(3, None, None, None)])
    assert_rows_equal(
        extract_events(items=search_lab_items(spark, sources, "lactate")),
        [(2, None, "Lactate", "lactate")],
    )


def test_summarizes_loaded_tables_and_profiles_columns(spark):
    rows = [(1, 2.5, at(3), "a"), (1, -1.0, at(1), None), (2, None, None, "a")]
    df = create_local_dataframe(
        spark, rows, "subject_id bigint, dose double, given timestamp_ntz, note string"
    )
    loaded_tables = [
        LoadedTable("emar", "csv", df),
        LoadedTable("omr", "parquet", df.select("note")),
        LoadedTable("poe", "missing"),
    ]
    expected_summary = [
        ("emar", "csv", 3, 2, 3),
        ("omr", "parquet", 3, None, 1),
        ("poe", "missing", None, None, None),
    ]
    assert_rows_equal(summarize_loaded_tables(spark, loaded_tables), expected_summary)
    expected_profiles = [
        ("emar", "subject_id", "bigint", 3, 0, 2, 1.0, 2.0, None, None),
        ("emar", "dose", "double", 3, 1, 2, -1.0, 2.5, None, None),
        ("emar", "given", "timestamp_ntz", 3, 1, 2, None, None, at(1), at(3)),
        ("emar", "note", "string", 3, 1, 1, None, None, None, None),
    ]
    assert_rows_equal(profile_columns({"emar": df}), expected_profiles)
