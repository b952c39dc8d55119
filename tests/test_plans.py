"""Tests for physical plan properties that only matter at scale, so other tests would not catch a regression."""

import re

import pytest
from pyspark.sql import DataFrame

from tests import hospital as h
from wardloom.discovery.profiles import profile_input_items
from wardloom.discovery.search import search_items
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.lookup import JoinLookup, build_lookup
from wardloom.plans.outputs import TABLES
from wardloom.sources.reader import Sources
from wardloom.streaming.live_tables import live_lab_results


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_event_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "events.parquet" in line
    ]


@pytest.fixture
def sources(spark, spark_settings, awkward_dir):
    """Return sources with automatic broadcast joins disabled, so Spark plans as if every table were large."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )
    return Sources(spark, awkward_dir)


# Expected number of (event table scans, shuffles) for each table build.
PLAN_BUDGETS = {
    "adt": (0, 0),
    "position": (1, 0),
    "crrt_events": (1, 0),
    "hospitalization": (0, 2),
    "patient": (0, 3),
    "vitals": (1, 1),
    "labs": (2, 1),
    "respiratory_support": (2, 4),
    "medication_admin_continuous": (1, 5),
}


@pytest.mark.parametrize("table", PLAN_BUDGETS)
def test_builds_meet_plan_budget_and_partition_windows_by_time(sources, table):
    plan = get_executed_plan(TABLES[table].build(sources))
    scans = find_event_scans(plan)
    assert (len(scans), len(re.findall(r"- Exchange ", plan))) == PLAN_BUDGETS[table]
    assert all(
        re.search(r"PushedFilters: \[.*(In|EqualTo)\(itemid", scan) for scan in scans
    )
    assert not re.search(
        r"Python|Pandas|NestedLoop|Cartesian|SinglePartition|Broadcast", plan
    )
    for window_spec in re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan
    ):
        assert "_slice" in window_spec or re.match(
            r"hadm_id#\w+, event_time#\w+,", window_spec
        )


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a helper that lists a DataFrame's event table scans, including those of upstream checkpoints and writes."""
    df_class, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return lambda df: find_event_scans("\n".join([*plans, get_executed_plan(df)]))


def test_assessments_scan_chartevents_once(sources, scans_of):
    (scan,) = scans_of(TABLES["patient_assessments"].build(sources))
    assert "In(itemid" in scan


def test_input_profile_scans_events_once(spark, sources, scans_of):
    assert len(scans_of(profile_input_items(spark, sources))) == 1


def test_search_scans_each_event_table_once_with_item_filter_pushdown(
    spark, sources, scans_of
):
    scans = scans_of(search_items(spark, sources, full_profile=True))
    assert len(scans) == 5 and all(
        re.search(r"(In|EqualTo)\(itemid", scan) for scan in scans
    )


def test_lookup_keys_are_pushed_down_as_in_list_or_range_filter(spark, sources):
    items_df = spark.range(300_001, 300_301).toDF("itemid")
    in_list_df, range_df = (
        lookup.restrict(sources["chartevents"], "itemid")
        for lookup in (
            build_lookup(items_df, "itemid"),
            JoinLookup(items_df, "itemid", max_pushed_keys=10),
        )
    )
    assert "In(itemid" in get_executed_plan(
        in_list_df
    ) and "LessThanOrEqual(itemid,300300)" in get_executed_plan(range_df)
    assert in_list_df.count() == range_df.count() > 0


def test_streaming_lab_duplicates_are_partially_aggregated_before_shuffle(sources):
    assert re.search(
        r"(?s)Exchange .*partial_min", get_executed_plan(live_lab_results(sources).rows)
    )


def test_filtered_sources_scan_only_selected_items(sources):
    lab_scan, *_ = find_event_scans(
        get_executed_plan(TABLES["labs"].build(sources.only(labs=["lactate"])))
    )
    assert f"EqualTo(itemid,{h.LACTATE})" in lab_scan


def test_scans_prune_unused_columns(sources):
    (scan,) = find_event_scans(get_executed_plan(TABLES["position"].build(sources)))
    assert (
        "ReadSchema: struct<hadm_id:bigint,itemid:bigint,charttime:timestamp_ntz,value:string>"
        in scan
    )


def test_join_group_aggregates_uses_skew_join_for_hot_key(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_executed_plan(
        join_group_aggregates(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )
