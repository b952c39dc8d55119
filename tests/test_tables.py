"""Example-based tests of each output table's transformation rules."""

from datetime import datetime

import pytest

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, make_sources, utc_at
from wardloom.plans.outputs import OutputFolder
from wardloom.tables.adt import adt_table
from wardloom.tables.hospitalization import hospitalization_table
from wardloom.tables.labs import labs_table
from wardloom.tables.medications import medication_admin_continuous_table
from wardloom.tables.patient import patient_table
from wardloom.tables.position import position_table
from wardloom.tables.respiratory import (
    resolve_respiratory_events,
    deduplicate_events,
    respiratory_support_table,
)
from wardloom.tables.tally import MetricsCollector
from wardloom.tables.vitals import vitals_table


def test_race_is_resolved_by_frequency_then_informativeness_then_recency(spark):
    races_by_patient = {
        1: ["UNKNOWN", "UNKNOWN", "WHITE"],
        2: ["WHITE", "UNKNOWN"],
        3: ["WHITE", "ASIAN"],
        4: [None],
        5: ["?"],
    }
    admissions = [
        {"subject_id": subject_id, "race": race, "admittime": at(index)}
        for subject_id, races in races_by_patient.items()
        for index, race in enumerate(races)
    ]
    patients = [{"subject_id": 1, "gender": "F"}, {"subject_id": 6, "gender": "f"}]
    result_df = patient_table(
        make_sources(spark, patients=patients, admissions=admissions)
    )
    assert_rows_equal(
        result_df.select("patient_id", "race_name", "race_category", "sex_category"),
        [
            ("1", "UNKNOWN", "Unknown", "Female"),
            ("2", "WHITE", "White", None),
            ("3", "ASIAN", "Asian", None),
            ("4", None, "Unknown", None),
            ("5", "?", None, None),
            ("6", None, None, None),
        ],
    )


def test_patient_uses_earliest_death_time(spark):
    sources = make_sources(
        spark,
        admissions=[{"deathtime": at(9)}, {"deathtime": at(3), "race": "ASIAN"}, {}],
    )
    assert_rows_equal(patient_table(sources).select("death_dttm"), [(utc_at(3),)])


def test_duplicate_subject_id_fails_the_build(spark):
    with pytest.raises(Exception, match="subject_id 1 occurs 2 times"):
        patient_table(make_sources(spark, patients=[{}, {}])).collect()


def test_age_and_discharge_category(spark):
    admissions = [
        {"admittime": datetime(2152, 1, 1), "discharge_location": "DIED"},
        {"admittime": datetime(2152, 12, 31, 23), "discharge_location": None},
        {"subject_id": 2, "discharge_location": "MOON"},
    ]
    sources = make_sources(
        spark, patients=[{"anchor_age": 50, "anchor_year": 2150}], admissions=admissions
    )
    result_df = hospitalization_table(sources).select(
        "hospitalization_id", "age_at_admission", "discharge_category"
    )
    assert_rows_equal(
        result_df, [("1", 52, "Expired"), ("2", 52, "Missing"), ("3", None, None)]
    )


def test_adt_drops_only_placeholder_unit_and_outpatient_transfers(spark):
    transfers = [
        {"careunit": unit} for unit in ("UNKNOWN", "Unknown", None, "East ICU", "Ward ")
    ] + [{"hadm_id": None}]
    result_df = adt_table(
        make_sources(spark, transfers=transfers), with_location_type=True
    )
    expected = [
        ("Unknown", "other", None),
        (None, None, None),
        ("East ICU", "icu", "medical"),
        ("Ward ", None, None),
    ]
    assert_rows_equal(
        result_df.select("location_name", "location_category", "location_type"),
        expected,
    )


def test_prone_position_requires_exact_match(spark):
    sources = make_sources(
        spark,
        chartevents=[
            make_chart_event(h.POSITION, text)
            for text in ("Prone", "Prone", "prone", None)
        ],
    )
    assert_rows_equal(
        position_table(sources).select("position_category"),
        [("prone",)] * 2 + [("not_prone",)] * 2,
    )


def test_vitals_are_converted_merged_and_deduplicated(spark):
    events = [
        make_chart_event(h.PULSE, "80", storetime=at(2)),
        make_chart_event(h.PULSE_BY_HAND, "80.0", storetime=at(1)),
        make_chart_event(h.PULSE, "81"),
        make_chart_event(h.PULSE, "fast"),
        make_chart_event(h.POUNDS, "154"),
        make_chart_event(h.FAHRENHEIT, "102.8", at(1)),
        make_chart_event(h.FAHRENHEIT, "100", at(2)),
        make_chart_event(h.CELSIUS, "37.25", at(2)),
        make_chart_event(h.SITE, "Ear", at(2)),
        make_chart_event(h.SITE, "Ear", at(3)),
    ]
    assert_rows_equal(
        vitals_table(make_sources(spark, chartevents=events)).drop(
            "hospitalization_id"
        ),
        [
            (utc_at(0), "Pulse by hand", "heart_rate", 80.0, None),
            (utc_at(0), "Pulse", "heart_rate", 81.0, None),
            (utc_at(0), "Pulse", "heart_rate", None, None),
            (utc_at(0), "Weight in pounds", "weight_kg", 69.8, None),
            (utc_at(1), "Temperature Fahrenheit", "temp_c", 39.3, None),
            (utc_at(2), "Temperature Celsius", "temp_c", 37.25, "Ear"),
        ],
    )


def test_temperatures_are_merged_regardless_of_item_mapping(spark):
    mapping_rows = [
        {"sheet": "vitals", "itemid": h.FAHRENHEIT, "source_name": "Uncategorized"}
    ]
    sources = make_sources(
        spark,
        mapping_rows=mapping_rows,
        chartevents=[
            make_chart_event(h.FAHRENHEIT, "98.6"),
            make_chart_event(h.SITE, "Ear"),
        ],
    )
    expected = [
        ("Temperature Fahrenheit", "temp_c", 37.0, "Ear"),
        ("Uncategorized", None, 98.6, None),
    ]
    assert_rows_equal(
        vitals_table(sources).drop("hospitalization_id", "recorded_dttm"), expected
    )


def test_labs_are_parsed_from_comments_converted_and_deduplicated(spark):
    def make_lab_event(itemid, **columns):
        return {
            "itemid": itemid,
            "storetime": at(1),
            "value": "as written",
            "valueuom": "raw",
            **columns,
        }

    lab_events = [
        make_lab_event(h.CALCIUM, valuenum=1.25),
        make_lab_event(h.TROPONIN, comments="<0.5"),
        make_lab_event(h.TROPONIN, valuenum=12500.0),
        make_lab_event(h.TROPONIN, valuenum=-0.0),
        make_lab_event(h.TROPONIN, comments="not done"),
        make_lab_event(h.SODIUM, comments="OVER 180"),
        make_lab_event(h.PO2, valuenum=90.0),
        make_lab_event(h.LACTATE, valuenum=1.0, hadm_id=None),
        make_lab_event(h.LACTATE, valuenum=1.0, storetime=datetime(2031, 11, 2, 1, 30)),
    ]
    chart_events = [
        make_chart_event(h.CHARTED_PO2, "90", storetime=at(1)),
        make_chart_event(h.CHARTED_PO2, "91", storetime=at(1)),
    ]
    result_df = labs_table(
        make_sources(spark, labevents=lab_events, chartevents=chart_events)
    )
    assert_rows_equal(
        result_df.select(
            "lab_name", "lab_value", "lab_value_numeric", "reference_unit"
        ),
        [
            ("Free calcium", "5.0", 5.0, "mg/dL"),
            ("Troponin", "500.0", 500.0, "ng/L"),
            ("Troponin", "12500000.0", 12_500_000.0, "ng/L"),
            ("Troponin", "-0.0", 0.0, "ng/L"),
            ("Troponin", None, None, "ng/L"),
            ("Sodium", "OVER 180", 180.0, "raw"),
            ("Oxygen tension", "as written", 90.0, "raw"),
            ("Charted oxygen tension", "91", 91.0, None),
        ],
    )


def test_respiratory_snapshot_uses_most_intensive_device_and_preferred_item(spark):
    events = [
        make_chart_event(h.DEVICE, "Prongs", storetime=at(0)),
        make_chart_event(h.DEVICE, "Tube ", storetime=at(1)),
        make_chart_event(h.MODE, "Idle"),
        make_chart_event(h.MASK_MODE, "Volume"),
        make_chart_event(h.OXYGEN, "150", storetime=at(0)),
        make_chart_event(h.OXYGEN, "40", storetime=at(1)),
        make_chart_event(h.OWN_BREATH_SIZE, "300"),
        make_chart_event(h.OTHER_BREATH_SIZE, "400"),
        make_chart_event(h.BREATH_SIZE, "n/a", at(1)),
        make_chart_event(h.OTHER_BREATH_SIZE, "400", at(1)),
        make_chart_event(h.DEVICE, "None", at(2)),
    ]
    result_df = respiratory_support_table(make_sources(spark, chartevents=events))
    assert_rows_equal(
        result_df.select(
            "device_name",
            "device_category",
            "mode_name",
            "mode_category",
            "fio2_set",
            "tidal_volume_obs",
        ),
        [
            ("Tube ", "IMV", "Idle", None, 0.4, 400.0),
            (None, None, None, None, None, None),
        ],
    )


def test_tracheostomy_flag_is_forward_filled_from_first_evidence(spark):
    devices = [(0, "Prongs"), (1, "Trach mask "), (2, "Prongs"), (500, "Prongs")]
    events = [make_chart_event(h.DEVICE, name, at(hour)) for hour, name in devices] + [
        make_chart_event(h.PEEP, "5", at(1))
    ]
    events += [
        make_chart_event(h.DEVICE, "Tube", at(hour), hadm_id=2) for hour in (3, 90)
    ]
    procedures = [
        {
            "hadm_id": 2,
            "itemid": h.TRACHEOSTOMY,
            "starttime": at(0),
            "endtime": at(hour),
            "value": value,
        }
        for hour, value in [(2, 2.0), (4, 1.0)]
    ]
    result_df = respiratory_support_table(
        make_sources(spark, chartevents=events, procedureevents=procedures)
    )
    expected = [("1", utc_at(hour), hour >= 1) for hour in (0, 1, 2, 500)]
    expected += [("2", utc_at(hour), hour >= 4) for hour in (2, 3, 4, 90)]
    assert_rows_equal(
        result_df.select("hospitalization_id", "recorded_dttm", "tracheostomy"),
        expected,
    )


def test_superseded_stay_events_are_dropped_only_on_conflict(spark):
    events = [
        make_chart_event(h.DEVICE, "Tube", stay_id=7),
        make_chart_event(h.DEVICE, "Prongs"),
        make_chart_event(h.PEEP, "5", stay_id=7),
    ]
    sources = make_sources(spark, chartevents=events)
    assert_rows_equal(
        deduplicate_events(sources).select("value_text"), [("Tube",), ("5",)]
    )
    assert_rows_equal(
        deduplicate_events(sources, superseded_stays=[7]).select("value_text"),
        [("Prongs",), ("5",)],
    )


def test_none_value_on_non_device_item_is_logged(spark, tmp_path, caplog):
    source_dir = h.write_tables(
        tmp_path,
        chartevents=[
            make_chart_event(h.DEVICE, "None"),
            make_chart_event(h.MODE, "None"),
        ],
    )
    assert resolve_respiratory_events(spark, source_dir).isEmpty()
    assert "1 events" in caplog.text and str(h.MODE) in caplog.text


def make_infusion(start, end, rate, status, itemid=h.PRESSOR):
    times = {"starttime": at(minutes=start), "endtime": at(minutes=end)}
    return {"itemid": itemid, **times, "rate": rate, "statusdescription": status}


# Each case pairs input intervals with the expected (minute, action, dose) events.
INFUSION_CASES = [
    (
        [
            make_infusion(0, 6000, 5, "ChangeDose/Rate"),
            make_infusion(6000, 6060, 8, "Stopped"),
        ],
        [
            (0, "start", 5),
            (6000, "continue after ChangeDose/Rate", 8),
            (6060, "Stopped", 0),
        ],
    ),
    ([make_infusion(0, 0, 3, "Stopped")], [(0, "start", 3)]),
    (
        [make_infusion(0, 60, 2, "Stopped"), make_infusion(30, 60, 4, "Paused")],
        [(0, "start", 2), (30, "start", 4)],
    ),
    (
        [make_infusion(0, 30, 5, "Paused"), make_infusion(0, 60, 5, "Stopped")],
        [(0, "start", 5), (30, "Paused", 0)],
    ),
    (
        [make_infusion(0, 60, 5, "ChangeDose/Rate")],
        [(0, "start", 5), (60, "ChangeDose/Rate", None)],
    ),
    (
        [
            make_infusion(0, 9, 1, None),
            make_infusion(9, 20, 9.5, "Paused"),
            make_infusion(9, 30, 10, "Paused", h.STRONG_PRESSOR),
        ],
        [
            (0, "start", 1),
            (9, "continue after ", 9.5),
            (20, "Paused", 0),
            (30, "Paused", 0),
        ],
    ),
    (
        [
            make_infusion(0, 9, 10, "Stopped"),
            make_infusion(0, 5, 5, "Stopped", h.STRONG_PRESSOR),
            make_infusion(5, 7, 2, "Paused"),
        ],
        [
            (0, "start", 10),
            (0, "start", 5),
            (5, "start", 2),
            (7, "Paused", 0),
            (9, "Stopped", 0),
        ],
    ),
]


def test_infusion_intervals_become_dose_events(spark):
    intervals = [
        {**interval, "hadm_id": case_id}
        for case_id, (case_intervals, _) in enumerate(INFUSION_CASES)
        for interval in case_intervals
    ]
    boluses = [
        {**make_infusion(0, 1, 99, "Stopped"), "ordercategoryname": "05-Med Bolus"},
        {**make_infusion(0, 1, 99, "Stopped"), "ordercategorydescription": "Drug Push"},
    ]
    result_df = medication_admin_continuous_table(
        make_sources(spark, inputevents=intervals + boluses)
    )
    expected = [
        (str(case_id), utc_at(minutes=minute), action, dose)
        for case_id, (_, events) in enumerate(INFUSION_CASES)
        for minute, action, dose in events
    ]
    assert_rows_equal(
        result_df.select(
            "hospitalization_id", "admin_dttm", "mar_action_name", "med_dose"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("table", "flaws"),
    [
        (
            "patient",
            {"patients_with_several_races": 1, "patients_with_several_ethnicities": 0},
        ),
        ("vitals", {"values_not_numbers": 2, "temperatures_not_numbers": 1}),
        (
            "respiratory_support",
            {
                "settings_not_numbers": 1,
                "none_outside_device_item": 1,
                "unlisted_devices": 1,
            },
        ),
    ],
)
def test_data_quality_metrics_are_collected_during_write(spark, tmp_path, table, flaws):
    item_values = [
        (h.PULSE, "?"),
        (h.PULSE, "?"),
        (h.PULSE, None),
        (h.CELSIUS, "warm"),
        (h.PEEP, "?"),
        (h.MODE, "None"),
    ]
    events = [make_chart_event(*entry) for entry in [*item_values, (h.DEVICE, "Hood")]]
    sources = make_sources(
        spark, chartevents=events, admissions=[{"race": "WHITE"}, {"race": "ASIAN"}]
    )
    output = OutputFolder(spark, str(tmp_path))
    assert (
        output.build(table, sources) == output.table(table).record()["flaws"] == flaws
    )


def test_metrics_are_computed_when_spark_never_reports_them(spark):
    collector = MetricsCollector()
    collector.count(spark.range(3), odd="id % 2 = 1")
    assert collector.totals(patience=0.1) == {"odd": 1}
