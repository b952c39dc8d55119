"""Tests for the hourly point-in-time panel and ICU day expansion, with hand-computed results on synthetic records."""

from datetime import datetime

from pyspark.sql.functions import spark_partition_id

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, make_sources, utc_at
from wardloom.analysis.icu_days import explode_icu_days, build_stay_spans
from wardloom.analysis.panel import icu_point_in_time_panel


def test_panel_excludes_future_and_stale_values(spark):
    chart_events = [
        *[
            make_chart_event(h.PULSE, "70", at(-3)),
            make_chart_event(h.PULSE, "none", at(0)),
            make_chart_event(h.PULSE, "50", at(0), hadm_id=2),
        ],
        *[
            make_chart_event(h.PULSE, "80", at(2)),
            make_chart_event(h.PULSE_BY_HAND, "90", at(2)),
            make_chart_event(h.POSITION, "Prone", at(-5000)),
        ],
    ]
    lab_events = [
        {"itemid": h.LACTATE, "valuenum": 2.5, "charttime": at(0), "storetime": at(1.5)}
    ]
    infusions = [
        {
            "itemid": h.PRESSOR,
            "rate": 0.1,
            "starttime": at(-900),
            "endtime": at(2),
            "statusdescription": "Odd",
        },
        {
            "itemid": h.DOPAMINE,
            "rate": 5.0,
            "starttime": at(1),
            "endtime": at(9),
            "statusdescription": "Stopped",
        },
    ]
    stays = [
        {"intime": at(0), "outtime": at(2.5)},
        {"stay_id": 7, "hadm_id": 3, "intime": at(0)},
    ]
    sources = make_sources(
        spark,
        icustays=stays,
        chartevents=chart_events,
        labevents=lab_events,
        inputevents=infusions,
    )
    columns = "stay_id icu_hour as_of_dttm heart_rate lactate position_category vasoactive_count".split()
    expected = [
        (1, 1, utc_at(1), 70.0, None, "prone", 1),
        (1, 2, utc_at(2), None, 2.5, "prone", 2),
        (1, 3, utc_at(3), 90.0, 2.5, "prone", 1),
        (7, 1, utc_at(1), None, None, None, 0),
    ]
    assert_rows_equal(
        icu_point_in_time_panel(spark, sources).select(*columns), expected
    )


def test_stay_with_far_future_outtime_explodes_all_days_across_partitions(spark):
    days_df = explode_icu_days(
        build_stay_spans(
            make_sources(
                spark, icustays=[{"intime": at(0), "outtime": datetime(9999, 1, 10)}]
            )
        )
    )
    partition_sizes = [
        count for _, count in days_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == (datetime(9999, 1, 10) - at(0)).days
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
