"""Job tests with expected rows computed by hand from each job's rules, covering each boundary condition."""

from datetime import date, datetime

import pytest

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, utc_at, write_tables
from wardloom.analysis import cohort, delirium, infusions, proning, ventilation
from wardloom.discovery import profiles, search, value_counts
from wardloom.plans import builds
from wardloom.quality import completeness, conflicts, times, validation
from wardloom.sources.events import read_full_events
from wardloom.sources.reader import Sources

MENTAL_STATUS = 228337
INATTENTION = 228301
THINKING = 228303


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def result(itemid, valuenum, charttime, **columns):
    return {
        "itemid": itemid,
        "valuenum": valuenum,
        "charttime": charttime,
        "storetime": at(99),
        **columns,
    }


def make_infusion(itemid, rate, start, end, **columns):
    interval = {
        "starttime": at(start),
        "endtime": at(end),
        "statusdescription": "Stopped",
    }
    return {"itemid": itemid, "rate": rate, "rateuom": "mg/h", **interval, **columns}


def test_assessments_union_all_instruments_except_pain(run):
    events = [
        make_chart_event(h.MOTOR, "4"),
        make_chart_event(h.RASS, "-4 Deep"),
        make_chart_event(224717, "No"),
        make_chart_event(229698, "Tense"),
    ]
    assessments_df = run(
        builds.build_patient_assessments,
        chartevents=[*events, make_chart_event(INATTENTION, "No")],
        icustays=[{}],
    )
    assert_rows_equal(
        assessments_df.select(
            "assessment_category",
            "assessment_group",
            "numerical_value",
            "categorical_value",
            "text_value",
        ),
        [
            ("gcs_total", "consciousness", 13.0, None, None),
            ("gcs_motor", None, 4.0, None, None),
            ("gcs_verbal", None, None, None, None),
            ("gcs_eye", None, None, None, None),
            ("RASS", None, -4.0, None, "-4 Deep"),
            ("sbt_delivery_pass_fail", None, None, "Fail", None),
            ("cam_inattention", None, None, "No", None),
            ("cam_total", None, None, "Negative", None),
        ],
    )


def test_crrt_events_keep_duplicates_and_nulls_for_mapped_items_only(run):
    events = [
        make_chart_event(226457, "80"),
        make_chart_event(226457, "80"),
        make_chart_event(224154, None),
        make_chart_event(226499, "1"),
    ]
    crrt_df = run(builds.build_crrt_events, chartevents=events).select(
        "recorded_dttm", "variable", "value"
    )
    assert_rows_equal(
        crrt_df, [(utc_at(0), "removed", "80")] * 2 + [(utc_at(0), "flow", None)]
    )


def test_first_day_window_includes_start_and_excludes_end(run):
    pulses = [("10", at(0, -1)), ("60", at(0)), ("71", at(23, 59)), ("200", at(24))]
    features_df = run(
        cohort.icu_first_day_features,
        patients=[{"anchor_age": 60, "anchor_year": 2029}],
        admissions=[{"deathtime": at(500)}],
        icustays=[{"intime": at(0), "outtime": at(1)}, {"stay_id": 2, "hadm_id": 9}],
        chartevents=[make_chart_event(h.PULSE, *pulse) for pulse in pulses],
        labevents=[
            result(h.LACTATE, 2.0, at(0)),
            result(h.LACTATE, 9.0, at(24)),
            result(h.PLATELETS, 90.0, at(5)),
        ],
    )
    actual_df = features_df.select(
        "stay_id",
        "age",
        "died",
        "heart_rate_median",
        "lactate_max",
        "platelet_count_min",
    )
    assert_rows_equal(
        actual_df, [(1, 62, True, 65.5, 2.0, 90.0), (2, None, None, None, None, None)]
    )


def test_exposure_weights_doses_by_duration_and_excludes_pauses(run):
    dopamine_infusions = [
        make_infusion(h.DOPAMINE, 5.0, 0, 2),
        make_infusion(h.DOPAMINE, 10.0, 2, 3),
        make_infusion(h.DOPAMINE, 1.0, 7, 7.5),
    ]
    exposure_df = run(
        infusions.vasoactive_exposure,
        inputevents=[*dopamine_infusions, make_infusion(h.SEDATIVE, 9.0, 0, 9)],
    )
    assert_rows_equal(
        exposure_df, [("1", "dopamine", "mg/h", utc_at(0), 3.5, 20.5, 10.0)]
    )


def test_fio2_is_forward_filled_for_four_hours_and_never_backfilled(run):
    collection_times = [at(0, 59), at(1), at(5), at(5, 1)]
    lab_events = [result(h.PO2, 80.0, time) for time in collection_times]
    ratios_df = run(
        ventilation.oxygenation_ratio,
        chartevents=[make_chart_event(h.OXYGEN, "40", at(1))],
        labevents=lab_events,
    )
    expected = [
        (utc_at(0, 59), None),
        (utc_at(1), 200.0),
        (utc_at(5), 200.0),
        (utc_at(5, 1), None),
    ]
    assert_rows_equal(ratios_df.select("lab_collect_dttm", "ratio"), expected)


def test_delirium_takes_precedence_and_coma_requires_daily_max_rass_at_most_minus_four(
    run,
):
    events = [
        *[
            make_chart_event(item, "Yes", at(0))
            for item in (MENTAL_STATUS, INATTENTION, THINKING)
        ],
        *[
            make_chart_event(h.RASS, text, at(hour))
            for text, hour in [("-5 ", 18), ("-4 ", 19), ("-4 ", 48), ("-3 ", 49)]
        ],
        *[make_chart_event(INATTENTION, "No", at(hour)) for hour in (24, 72)],
    ]
    daily_status_df = run(
        delirium.daily_delirium_coma_status, chartevents=events
    ).select("utc_date", "status")
    statuses = ["delirium", "coma", "unassessed", "clear"]
    assert_rows_equal(
        daily_status_df,
        [(date(2031, 1, day), status) for day, status in enumerate(statuses, 10)],
    )


def test_conflicting_doses_are_sorted_lexicographically_by_order_id(run):
    conflicting_infusions = [
        make_infusion(h.PRESSOR, 1.0, 0, 1, linkorderid=9),
        make_infusion(h.STRONG_PRESSOR, 5.0, 0, 2, linkorderid=10),
    ]
    resolved_df = run(
        conflicts.resolve_medication_conflicts, inputevents=conflicting_infusions
    )
    stop_rows = [
        (policy, order_id, 0.0, 1, None)
        for policy in ("keep_first", "drop_all")
        for order_id in ("9", "10")
    ]
    actual_df = resolved_df.select(
        "policy", "med_order_id", "med_dose", "group_size", "next_action"
    )
    assert_rows_equal(actual_df, [("keep_first", "10", 5.0, 2, "start"), *stop_rows])


def test_adjacent_stays_do_not_overlap(run):
    stay_intervals = {
        1: (at(0), at(10)),
        2: (at(8, 30), at(20)),
        3: (at(20), at(30)),
        4: (at(0), None),
    }
    stays = [
        {"stay_id": stay_id, "intime": start, "outtime": end}
        for stay_id, (start, end) in stay_intervals.items()
    ]
    events = [
        *(
            make_chart_event(h.PULSE, "80", at(50), stay_id=stay_id)
            for stay_id in (1, 1, 2, 3)
        ),
        make_chart_event(h.BREATHS, "9", at(9)),
    ]
    assert_rows_equal(
        run(conflicts.overlapping_icu_stays, icustays=stays, chartevents=events),
        [(1, 1, 2, 1.5, 1)],
    )


def test_lab_conflicts_report_their_cause(run):
    second_results = [
        (h.SODIUM, 141.0),
        (h.SODIUM_STRIP, 139.0),
        (h.SODIUM_STRIP, 140.0),
    ]
    lab_events = [
        result(*entry, at(hour))
        for hour, second_result in enumerate(second_results)
        for entry in ((h.SODIUM, 140.0), second_result)
    ]
    conflicts_df = run(conflicts.lab_result_conflicts, labevents=lab_events).select(
        "min_value", "max_value", "cause"
    )
    assert_rows_equal(
        conflicts_df, [(140.0, 141.0, "same_test"), (139.0, 140.0, "merged_tests")]
    )


def test_calendar_band_uses_utc_year(run):
    year_end_events = [
        make_chart_event(h.POSITION, "Prone", datetime(2031, 12, 31, hour))
        for hour in (18, 19, 19)
    ]
    bands_df = run(
        proning.prone_by_calendar_band,
        patients=[{"anchor_year": 2030, "anchor_year_group": "2008 - 2010"}],
        admissions=[{}],
        chartevents=[
            *year_end_events,
            make_chart_event(h.POSITION, "prone"),
            make_chart_event(h.POSITION, "Supine", hadm_id=9),
        ],
    )
    assert_rows_equal(
        bands_df, [(2009, 2011, 2, 1, 1), (2010, 2012, 2, 2, 1), (None, None, 1, 0, 0)]
    )


def test_each_event_table_has_its_own_profile(spark, tmp_path):
    infusion_rows = [
        (1.0, None, "b"),
        (1.0, 7.0, "a"),
        (4.0, None, "b"),
        (100.0, None, "B"),
        (None, None, ""),
    ]
    infusion_rows = [
        dict(zip(("rate", "amount", "rateuom"), row, strict=True))
        for row in infusion_rows
    ]
    source_dir = write_tables(
        tmp_path,
        chartevents=[
            make_chart_event(item, text)
            for item in (h.PULSE, h.POSITION)
            for text in ("60", "90", "90", "", None)
        ],
        procedureevents=[
            {"itemid": 225441, "value": value} for value in (1.0, 4.0, None)
        ],
        datetimeevents=[
            {"itemid": h.LINE_PLACED, "value": value} for value in (at(5), at(-5), None)
        ],
        inputevents=[{"itemid": h.PRESSOR, **row} for row in infusion_rows],
        ingredientevents=[{"itemid": h.WATER, **row} for row in infusion_rows[1:]],
    )

    def get_item_stats(job):
        profile_df = job(spark, source_dir).filter("event_count > 0")
        return profile_df.select(
            profile_df.columns[profile_df.columns.index("event_count") :]
        )

    expected_chart_stats = [
        (5, 60.0, 80.0, 90.0, None),
        (5, None, None, None, "90: 2, 60: 1"),
    ]
    assert_rows_equal(
        get_item_stats(profiles.profile_chart_items), expected_chart_stats
    )
    assert_rows_equal(
        get_item_stats(profiles.profile_procedure_items), [(3, 1.0, 2.5, 4.0)]
    )
    assert_rows_equal(
        get_item_stats(profiles.profile_datetime_items), [(3, at(-5), at(5))]
    )
    assert_rows_equal(
        get_item_stats(profiles.profile_ingredient_items),
        [(4, 1.0, 4.0, 100.0, 7.0, 7.0, 7.0)],
    )
    histograms = (None, "b: 2, B: 1, a: 1", None, None, None)
    assert_rows_equal(
        get_item_stats(profiles.profile_input_items),
        [(5, 1.0, 2.5, 100.0, 7.0, 7.0, 7.0, *histograms)],
    )
    counts_df = value_counts.item_value_counts(spark, source_dir).select(
        "value", "value_count", "share", "place"
    )
    expected_unit_counts = [("b", 2, 0.5, 1), ("B", 1, 0.25, 2), ("a", 1, 0.25, 3)]
    assert_rows_equal(
        counts_df, [("90", 2, 2 / 3, 1), ("60", 1, 1 / 3, 2), *expected_unit_counts]
    )


def test_medication_search_supports_event_extraction_and_draft_mapping(spark, tmp_path):
    input_events = [
        make_infusion(h.PRESSOR, 2.0, 0, 1),
        make_infusion(h.DOPAMINE, 5.0, 0, 1),
    ]
    sources = Sources(spark, write_tables(tmp_path, inputevents=input_events))
    matches_df = search.search_items(spark, sources, ["norepinephrine", "NOREPINE"])
    assert_rows_equal(
        read_full_events(sources, matches_df).select("label", "rate", "value_text"),
        [("Norepinephrine", 2.0, None)],
    )
    assert_rows_equal(
        read_full_events(sources, [h.DOPAMINE, h.SODIUM]).select("rate"), [(5.0,)]
    )

    search.draft_medication_sheet(
        spark, sources, more_keywords=[], sheet_dir=str(tmp_path / "draft")
    )
    draft_df = spark.read.csv(str(tmp_path / "draft"), header=True).select(
        "kw", "mapped_category", "rateuom_instances"
    )
    expected_matches = [
        (keyword, "norepinephrine", "mg/h: 1")
        for keyword in ("epinephrine", "norepinephrine")
    ]
    assert_rows_equal(draft_df, [("dopamine", None, None), *expected_matches])


def test_lab_result_is_counted_for_each_rule_it_violates(run):
    lab_events = [
        result(h.SODIUM, 140.0, at(0)),
        result(h.CREATININE, 1.0, None),
        result(h.BILIRUBIN, 1.0, at(0)),
    ]
    failed_df = (
        run(validation.validate_labs, labevents=lab_events)
        .filter("NOT passed")
        .drop("passed")
    )
    assert_rows_equal(
        failed_df,
        [("lab_collect_dttm", "not_null", 3, 1), ("lab_category", "in_set", 3, 2)],
    )


def test_core_table_validation_allows_zero_but_not_negative_durations(run):
    transfers = [
        {"careunit": "Ward", "intime": at(5), "outtime": at(end)} for end in (4, 5, 6)
    ]
    failed_df = run(validation.validate_core_tables, transfers=transfers).filter(
        "NOT passed"
    )
    assert_rows_equal(
        failed_df.select("table_name", "rule", "rows_checked", "failures"),
        [("adt", "in_order", 3, 1)],
    )


def test_only_non_numeric_strings_are_reported_as_unparseable(run):
    events = [
        make_chart_event(h.PULSE, text) for text in ("12,5", "12,5", " 80 ", None)
    ] + [make_chart_event(h.POSITION, "Prone")]
    (row,) = run(completeness.unreadable_chart_numbers, chartevents=events).collect()
    assert (row.itemid, row.value, row[-1]) == (h.PULSE, "12,5", 2)


def test_dst_audit_at_boundaries_of_both_transitions(run):
    local_times = [
        "2037-03-08 01:59",
        "2037-03-08 02:00",
        "2037-11-01 01:00",
        "2037-11-01 02:00",
        "2038-11-07 01:30",
    ]
    audit_df = run(
        times.clock_change_audit,
        transfers=[{"intime": datetime.fromisoformat(time)} for time in local_times],
    )
    expected = [("plain", 2), ("skipped", 1), ("ambiguous", 1), ("flat", 1)]
    assert_rows_equal(audit_df.select("clock_case", "value_count"), expected)


def test_admission_at_time_of_death_is_not_flagged(run):
    records = [(0, at(10)), (10, None), (11, None), (5, at(20))]
    admissions = [
        {"admittime": at(hour), "deathtime": death_time} for hour, death_time in records
    ]
    conflicts_df = run(times.admissions_after_death, admissions=admissions).select(
        "hadm_id", "conflict"
    )
    assert_rows_equal(conflicts_df, [(3, "admitted_after_death"), (4, "second_death")])
