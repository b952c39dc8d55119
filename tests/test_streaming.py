"""Tests that streaming output matches batch output, including across restarts and micro-batch replays."""

import random
from datetime import datetime
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import hospital as h
from tests.comparison import assert_rows_equal, to_tuples
from tests.hospital import at, make_chart_event, make_sources
from wardloom.sources.reader import Sources
from wardloom.streaming.feeds import read_source_stream
from wardloom.streaming.live_tables import (
    STREAMING_TABLES,
    live_crrt_matches,
    live_latest_vitals,
    live_tracheostomy_onset,
)

FEEDS = ("chartevents", "labevents", "procedureevents")


def delete_last_commit(table_path: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        (table_path / "_checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, name
):
    def write_input_part(part: int) -> None:
        for table in FEEDS:
            arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
            shuffled_indices = random.Random(0).sample(
                range(arrow_table.num_rows), arrow_table.num_rows
            )
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(shuffled_indices[part::3]),
                tmp_path / table / f"{part}.parquet",
            )

    def create_streaming_table():
        streams = {
            table: read_source_stream(
                spark, table, str(tmp_path / table), max_files_per_batch=1
            )
            for table in FEEDS
        }
        return STREAMING_TABLES[name](sources.with_frames(**streams))

    sources = Sources(spark, awkward_dir)
    output_path = tmp_path / "stored"
    write_input_part(0)
    write_input_part(1)
    create_streaming_table().catch_up(str(output_path), state_partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"
    delete_last_commit(output_path)
    write_input_part(2)
    create_streaming_table().catch_up(str(output_path))

    expected = to_tuples(STREAMING_TABLES[name](sources).rows)
    assert expected
    assert_rows_equal(create_streaming_table().read(str(output_path)), expected)


def test_source_stream_rejects_file_with_missing_column(spark, tmp_path):
    for name, missing_columns in {"first": [], "second": ["storetime"]}.items():
        pq.write_table(
            h.to_arrow("labevents", [{}]).drop_columns(missing_columns),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(
        ValueError, match=r"second.parquet lacks the columns \['storetime'\]"
    ):
        read_source_stream(spark, "labevents", str(tmp_path))


def test_running_stream_processes_new_files(spark, tmp_path):
    def ingest_file(file_name: str, *events: dict) -> None:
        pq.write_table(h.to_arrow("chartevents", list(events)), tmp_path / file_name)
        (tmp_path / "feed" / file_name).hardlink_to(tmp_path / file_name)
        query.processAllAvailable()

    (tmp_path / "feed").mkdir()
    stream_df = read_source_stream(spark, "chartevents", str(tmp_path / "feed"))
    output_path = str(tmp_path / "stored")
    streaming_table = live_latest_vitals(
        make_sources(spark).with_frames(chartevents=stream_df)
    )
    query = streaming_table.start(output_path, every="100 milliseconds")
    try:
        ingest_file("first.parquet", make_chart_event(h.PULSE, "80", at(2)))
        assert_rows_equal(
            streaming_table.read(output_path).select("vital_value"), [(80.0,)]
        )
        ingest_file(
            "second.parquet",
            make_chart_event(h.PULSE, "70", at(1)),
            make_chart_event(h.SATURATION, "97", at(1)),
        )
        assert_rows_equal(
            streaming_table.read(output_path).select("vital_value"), [(80.0,), (97.0,)]
        )
    finally:
        query.stop()


def test_open_ended_session_matches_readings_with_small_state(spark, tmp_path):
    session = {"itemid": 225802, "starttime": at(0), "endtime": datetime(9999, 12, 31)}
    rows_by_table = {
        "procedureevents": [session],
        "chartevents": [
            make_chart_event(226457, "1", at(hour)) for hour in (-2, 5, 90_000)
        ],
    }
    for table, rows in rows_by_table.items():
        (tmp_path / table).mkdir()
        pq.write_table(h.to_arrow(table, rows), tmp_path / table / "first.parquet")
    streams = {
        table: read_source_stream(spark, table, str(tmp_path / table))
        for table in rows_by_table
    }
    streaming_table = live_crrt_matches(make_sources(spark).with_frames(**streams))
    output_path = str(tmp_path / "stored")
    query = streaming_table.start(output_path, state_partitions=2)
    query.awaitTermination()
    assert_rows_equal(
        streaming_table.read(output_path).select("charttime"), [(at(5),), (at(90_000),)]
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 20


@pytest.mark.parametrize(
    "order", [("chartevents", "procedureevents"), ("procedureevents", "chartevents")]
)
def test_open_ended_session_matches_long_history_without_duplicating_state(
    spark, tmp_path, order
):
    rows_by_table = {
        "chartevents": [
            make_chart_event(226457, "1", at(minutes=10 * step))
            for step in range(20_000)
        ],
        "procedureevents": [
            {"itemid": 225802, "starttime": at(0), "endtime": datetime(9999, 12, 31)}
        ],
    }
    for table in order:
        (tmp_path / table).mkdir()
    streams = {
        table: read_source_stream(spark, table, str(tmp_path / table))
        for table in order
    }
    streaming_table = live_crrt_matches(make_sources(spark).with_frames(**streams))
    output_path = str(tmp_path / "stored")
    for table in order:
        for i, rows in enumerate(batched(rows_by_table[table], 3_500)):
            pq.write_table(h.to_arrow(table, rows), tmp_path / table / f"{i}.parquet")
        (
            query := streaming_table.start(output_path, state_partitions=2)
        ).awaitTermination()
    assert_rows_equal(
        streaming_table.read(output_path).select("charttime"),
        [(event["charttime"],) for event in rows_by_table["chartevents"]],
    )
    assert (
        sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"])
        < 25_000
    )


def test_latest_vitals_prioritize_charttime_over_storetime(spark):
    events = [
        make_chart_event(h.PULSE, "70", at(1), storetime=at(90)),
        make_chart_event(h.PULSE, "80", at(2), storetime=at(2)),
        make_chart_event(h.PULSE, "99", at(2)),
        make_chart_event(h.PULSE, "off", at(3)),
        make_chart_event(h.FAHRENHEIT, "98.6", at(2)),
        make_chart_event(h.SITE, "1", at(3)),
    ]
    latest_df = live_latest_vitals(make_sources(spark, chartevents=events)).rows
    assert_rows_equal(
        latest_df.select("vital_category", "vital_value"),
        [("heart_rate", 80.0), ("temp_c", 37.0)],
    )


def test_tracheostomy_onset_prefers_procedure_over_device_on_tie(spark):
    events = [
        make_chart_event(h.DEVICE, "Trach mask ", at(1), hadm_id=hadm_id)
        for hadm_id in (1, 1, 2)
    ]
    procedures = [
        {"hadm_id": n, "itemid": h.TRACHEOSTOMY, "endtime": at(n), "value": 1.0}
        for n in (1, 2)
    ]
    onsets_df = live_tracheostomy_onset(
        make_sources(spark, chartevents=events, procedureevents=procedures)
    ).rows
    assert_rows_equal(onsets_df, [(1, at(1), "procedure", 3), (2, at(1), "device", 2)])
