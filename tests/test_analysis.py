"""Boundary-condition tests for the analysis tables, with hand-computed expected results."""

from datetime import datetime, timedelta

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import (
    at,
    make_chart_event,
    make_sources,
    to_dataframe,
    utc_at,
    write_tables,
)
from wardloom.analysis.dialysis import match_crrt_readings
from wardloom.analysis.doses import standardize_medication_doses
from wardloom.analysis.fluids import daily_fluid_balance
from wardloom.analysis.organ_failure import daily_organ_failure_score
from wardloom.analysis.pathways import link_admissions, find_icu_episodes
from wardloom.analysis.ventilation import (
    forward_fill_settings,
    find_ventilation_episodes,
)
from wardloom.operators.small import create_local_dataframe
from wardloom.quality.validation import validate_respiratory_support
from wardloom.tables.adt import transfers_with_location


def test_forward_fill_spans_days_and_resets_on_device_change(spark):
    # (hour, charted device, charted setting, expected segment, expected device, expected setting)
    timeline = [
        (0, None, 0.3, 1, None, 0.3),
        (1, "IMV", None, 2, "IMV", None),
        (2, None, 0.6, 2, "IMV", 0.6),
        (200, "IMV", None, 2, "IMV", 0.6),
        (300, "CPAP", None, 3, "CPAP", None),
        (400, None, None, 3, "CPAP", None),
    ]
    schema = "hadm_id bigint, event_time timestamp_ntz, device_category string, fio2_set double"
    input_rows = [(1, at(hour), *row[:2]) for hour, *row in timeline] + [
        (2, at(9), "IMV", None)
    ]
    expected = [(1, at(hour), *row[2:]) for hour, *row in timeline] + [
        (2, at(9), 1, "IMV", None)
    ]
    assert_rows_equal(
        forward_fill_settings(
            create_local_dataframe(spark, input_rows, schema), ["fio2_set"]
        ),
        expected,
    )


def test_ventilation_episode_ends_on_device_change_or_gap_over_24_hours(spark):
    devices = [
        (0, "IMV"),
        (24, "IMV"),
        (24, "CPAP"),
        (30, None),
        (48.5, "IMV"),
        (49, "CPAP"),
        (50, "IMV"),
        (52, "IMV"),
    ]
    schema = "hospitalization_id string, recorded_dttm timestamp, device_category string, tracheostomy boolean"
    respiratory_df = create_local_dataframe(
        spark, [("1", at(hour), device, hour > 51) for hour, device in devices], schema
    )
    episodes_df = find_ventilation_episodes(respiratory_df).select(
        "episode_no", "hours", "instant_count", "tracheostomy"
    )
    assert_rows_equal(
        episodes_df, [(1, 24.0, 2, False), (2, 0.0, 1, False), (3, 2.0, 2, True)]
    )


def test_crrt_readings_match_sessions_within_inclusive_buffer(spark, tmp_path):
    sessions = [
        {"itemid": 225802, "starttime": at(start), "endtime": at(end)}
        for start, end in [(10, 12), (13, 10)]
    ]
    times = [at(8, 59), at(9), at(13), at(13, 1)]
    source_dir = write_tables(
        tmp_path,
        procedureevents=sessions,
        chartevents=[make_chart_event(226457, "1", time) for time in times],
    )
    expected = [
        (None, times[0]),
        (1, times[1]),
        (1, times[2]),
        (None, times[3]),
        (2, None),
    ]
    assert_rows_equal(
        match_crrt_readings(spark, source_dir).select("orderid", "charttime"), expected
    )


def test_links_nested_admissions_using_latest_discharge_time(spark):
    intervals = [(0, 500), (10, 11), (100, 50), (506, None), (512.01, 600)]
    admissions = [
        {"admittime": at(start), "dischtime": end and at(end)}
        for start, end in intervals
    ]
    linked_df = link_admissions(to_dataframe(spark, "admissions", admissions))
    expected = [("1", 4, at(506))] * 4 + [("5", 1, at(600))]
    assert_rows_equal(
        linked_df.select("hospitalization_joined_id", "chain_size", "chain_end"),
        expected,
    )


def test_icu_episodes_flag_readmissions_within_48_hours(spark):
    unit_stays = [
        ("East ICU", 0, 5),
        ("UNKNOWN", 5, 5),
        ("West ICU", 5, 10),
        ("Ward", 10, 58),
        ("West ICU", 58, 60),
        (None, 60, None),
        ("East ICU", 108.5, None),
    ]
    transfers = [
        {"careunit": unit, "intime": at(start), "outtime": end and at(end)}
        for unit, start, end in unit_stays
    ]
    assert_rows_equal(
        find_icu_episodes(
            transfers_with_location(make_sources(spark, transfers=transfers))
        ).drop("hadm_id"),
        [
            (1, at(0), at(10), "medical", 2, None, False),
            (2, at(58), at(60), None, 1, 48.0, True),
            (3, at(108.5), None, "medical", 1, 48.5, False),
        ],
    )


def test_organ_failure_score_uses_worst_value_per_day(spark, tmp_path):
    def make_lab_event(itemid, value, hour):
        return {
            "itemid": itemid,
            "valuenum": value,
            "charttime": at(hour),
            "storetime": at(hour + 1),
        }

    source_dir = write_tables(
        tmp_path,
        icustays=[{"intime": at(0), "outtime": at(80)}],
        chartevents=[
            *[make_chart_event(h.OXYGEN, "100", at(hour)) for hour in (1, 25)],
            make_chart_event(h.DEVICE, "Tube", at(1)),
            make_chart_event(h.DEVICE, "Prongs", at(25)),
            make_chart_event(h.MOTOR, "1", at(3)),
            *[
                make_chart_event(h.MEAN_PRESSURE, value, at(hour))
                for value, hour in [("65", 50), ("0", 73), ("40", 80)]
            ],
        ],
        labevents=[
            *[make_lab_event(h.PO2, 90.0, hour) for hour in (2, 26)],
            *[make_lab_event(h.PLATELETS, count, 4) for count in (200.0, 49.0)],
            make_lab_event(h.BILIRUBIN, 1.2, 4),
            make_lab_event(h.CREATININE, 0.8, 4),
            make_lab_event(h.CREATININE, 5.0, 24),
        ],
        inputevents=[
            {
                "itemid": h.PRESSOR,
                "starttime": at(5),
                "endtime": at(48),
                "rate": 0.2,
                "rateuom": "mcg/kg/min",
            }
        ],
    )
    assert_rows_equal(
        daily_organ_failure_score(spark, source_dir).drop(
            "stay_id", "hospitalization_id", "start_dttm", "has_unconverted_dose"
        ),
        [
            (1, utc_at(24), 4, 3, 1, 4, 2, 0, 14, 6),
            (2, utc_at(48), 2, None, None, 4, None, 4, 10, 3),
            (3, utc_at(72), None, None, None, 1, None, None, 1, 1),
            (4, utc_at(80), None, None, None, None, None, None, 0, 0),
        ],
    )


def make_infusion(itemid, rate, unit, start=1, **columns):
    interval = {"starttime": at(start), "endtime": at(start, 30)}
    return {"itemid": itemid, "rate": rate, "rateuom": unit, **interval, **columns}


def make_urine_output(volume_ml, hour, **columns):
    return {
        "itemid": h.URINE,
        "charttime": at(hour),
        "value": volume_ml,
        "valueuom": "mL",
        **columns,
    }


def test_organ_failure_score_covers_every_day_and_normalizes_dose_units(
    spark, tmp_path
):
    ambiguous_dst_time = datetime(2037, 11, 1, 1, 30)
    ten_days = timedelta(days=10)
    source_dir = write_tables(
        tmp_path,
        icustays=[
            {"intime": at(0)},
            {
                "stay_id": 2,
                "hadm_id": 2,
                "intime": ambiguous_dst_time - ten_days,
                "outtime": ambiguous_dst_time,
            },
            {
                "stay_id": 3,
                "hadm_id": 3,
                "intime": ambiguous_dst_time,
                "outtime": datetime(2037, 11, 3),
            },
        ],
        chartevents=[
            make_chart_event(h.MEAN_PRESSURE, "60", at(96)),
            make_chart_event(
                h.MEAN_PRESSURE, "60", ambiguous_dst_time, hadm_id=3, stay_id=3
            ),
        ],
        inputevents=[
            make_infusion(h.PRESSOR, 0.5, "mcg/kg/min", 1),
            make_infusion(h.PRESSOR, 0.0005, "mg/kg/min", 25),
            make_infusion(h.PRESSOR, 50.0, "mL/h", 49),
        ],
        outputevents=[
            make_urine_output(199.0, 1),
            make_urine_output(200.0, 25),
            make_urine_output(500.0, 49),
            make_urine_output(10.0, 96),
        ],
    )
    daily_scores_df = daily_organ_failure_score(spark, source_dir)
    assert_rows_equal(
        daily_scores_df.select(
            "stay_id",
            "icu_day",
            "cardiovascular_score",
            "has_unconverted_dose",
            "renal_score",
        ),
        [
            *[
                (1, 1, 4, False, 4),
                (1, 2, 4, False, 3),
                (1, 3, 3, True, 0),
                (1, 4, None, False, None),
            ],
            *[
                (1, 5, 1, False, None),
                (3, 1, 1, False, None),
                (3, 2, None, False, None),
            ],
            *[(2, day, None, False, None) for day in range(1, 11)],
        ],
    )


def test_fluid_balance_prorates_intake_across_days(spark, tmp_path):
    def make_fluid_input(volume_ml, start, end, **columns):
        volume = {"amount": volume_ml, "amountuom": "ML"}
        return {
            "itemid": h.SEDATIVE,
            "starttime": at(start),
            "endtime": at(end),
            **volume,
            **columns,
        }

    source_dir = write_tables(
        tmp_path,
        icustays=[
            {"intime": at(0), "outtime": at(48)},
            {"stay_id": 2, "intime": at(0), "outtime": at(-1)},
            {"stay_id": 3},
        ],
        inputevents=[
            *[make_fluid_input(400.0, 21, 25, storetime=at(hour)) for hour in (25, 26)],
            *[
                make_fluid_input(60.0, -1, 1),
                make_fluid_input(7.0, 24, 20),
                make_fluid_input(-5.0, 1, 2),
                make_fluid_input(9.0, 1, 2, amountuom="mg"),
            ],
        ],
        outputevents=[
            make_urine_output(50.0, 24),
            make_urine_output(50.0, 48),
            make_urine_output(5.0, 30, itemid=h.DRAIN),
            make_urine_output(1.0, 24, stay_id=2),
        ],
    )
    assert_rows_equal(
        daily_fluid_balance(spark, source_dir).drop("hadm_id"),
        [
            (1, 1, utc_at(0), True, 330.0, None, None, 330.0),
            (1, 2, utc_at(24), True, 107.0, 55.0, 50.0, 52.0),
            (2, 1, utc_at(0), True, None, None, None, 0.0),
            (2, 2, utc_at(24), False, None, 1.0, 1.0, -1.0),
        ],
    )


def test_dose_conversion_uses_weight_as_of_administration_time(spark, tmp_path):
    weight_readings = [("220.5", 2), ("110.25", 5), ("99", 5), ("0", 6)]
    source_dir = write_tables(
        tmp_path,
        dose_tiers=[
            {"med_category": "norepinephrine", "dose_unit": "mL/h"},
            {
                "med_category": "norepinephrine",
                "dose_unit": "mcg/kg/min",
                "base_points": 3,
                "four_above": 0.1,
            },
        ],
        chartevents=[
            make_chart_event(h.POUNDS, pounds, at(hour))
            for pounds, hour in weight_readings
        ],
        inputevents=[
            *[make_infusion(h.PRESSOR, 0.6, " MG/h", hour) for hour in (1, 5, 7)],
            make_infusion(h.PRESSOR, 0.6, "units/h", 9),
            make_infusion(h.PRESSOR, 0.6, "mg/h", 1, hadm_id=2),
            make_infusion(h.DOPAMINE, 5.0, "mg/h", 11),
        ],
    )
    doses_df = standardize_medication_doses(spark, source_dir).filter(
        "status <> 'no_dose'"
    )
    assert_rows_equal(
        doses_df.select(
            "admin_dttm", "weight_kg", "standard_dose", "status", "tier_points"
        ),
        [
            (utc_at(1), 100.0, 0.1, "ok", 3),
            (utc_at(5), 50.0, 0.2, "ok", 4),
            (utc_at(7), 50.0, 0.2, "ok", 4),
            (utc_at(9), 50.0, None, "bad_unit", 3),
            (utc_at(1), None, None, "no_weight", 3),
            (utc_at(11), 50.0, None, "no_standard", None),
        ],
    )


def test_respiratory_validation_reports_rows_with_all_null_values(spark, tmp_path):
    events = [
        make_chart_event(h.PEEP, value, at(hour))
        for hour, value in enumerate(["5", "5", "n/a", "5"])
    ]
    report_df = validate_respiratory_support(
        spark, write_tables(tmp_path, chartevents=events), str(tmp_path / "report")
    )
    assert_rows_equal(
        report_df.filter("NOT passed").select("rule", "failures"),
        [("has_payload", 1), ("set_equals", 8)],
    )
    failed_rows_df = spark.read.parquet(
        str(tmp_path / "report/rows_without_payload.parquet")
    )
    assert_rows_equal(failed_rows_df, [("1", utc_at(2), False, 0.25)])
