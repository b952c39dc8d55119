"""Example-based tests for the bedside assessment scores."""

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, make_sources
from wardloom.scores.braden import QUESTIONS, braden_rows
from wardloom.scores.breathing_trials import breathing_trial_rows
from wardloom.scores.cam_icu import cam_icu_rows
from wardloom.scores.cpot import CpotComponent, cpot_rows
from wardloom.scores.gcs import INTUBATED, gcs_rows
from wardloom.scores.rass import rass_rows


def test_gcs_forward_fills_components_one_step_but_not_across_intubation(spark):
    # Each case is (hour, charted (motor, verbal, eye), expected (total, motor, verbal, eye)).
    cases = [
        (0, ("4", "3", "2"), (9, 4, 3, 2)),
        (1, ("5", None, None), (10, 5, 3, 2)),
        (2, ("5", None, None), (14, 5, None, None)),
        (3, ("1", INTUBATED, "1"), (15, 1, 0, 1)),
        (4, (None, "4", None), (14, 1, 4, 1)),
        (10, ("3", None, None), (12, 3, None, None)),
        (11, (None, INTUBATED, None), (15, 3, 0, None)),
        (12, ("2", None, None), (15, 2, 0, None)),
        (23, ("1", "1", "1"), (3, 1, 1, 1)),
        (28.9, (None, None, "2"), (4, 1, 1, 2)),
    ]
    events = [
        make_chart_event(itemid, text, at(hour))
        for hour, charted, _ in cases
        for itemid, text in zip((h.MOTOR, h.VERBAL, h.EYES), charted, strict=True)
        if text
    ]
    scores_df = gcs_rows(
        make_sources(
            spark,
            chartevents=[*events, make_chart_event(h.EYES, "1", stay_id=404)],
            icustays=[{}],
        )
    )
    expected = [
        (at(hour), category, value)
        for hour, _, expected_scores in cases
        for category, value in zip(
            ("gcs_total", "gcs_motor", "gcs_verbal", "gcs_eye"),
            expected_scores,
            strict=True,
        )
    ]
    assert_rows_equal(
        scores_df.select("charttime", "assessment_category", "numerical_value"),
        expected,
    )


def test_rass_parses_score_from_text_prefix(spark):
    texts = [
        "-5 Unarousable",
        "-5 Zero response",
        " 0 Calm",
        "+1 Restless",
        "0 Calm",
        None,
    ]
    scores_df = rass_rows(
        make_sources(
            spark, chartevents=[make_chart_event(h.RASS, text) for text in texts]
        )
    )
    expected = [
        (-5, "-5 Unarousable"),
        (0, " 0 Calm"),
        (1, "+1 Restless"),
        (None, "0 Calm"),
    ]
    assert_rows_equal(scores_df.select("numerical_value", "text_value"), expected)


def test_braden_total_requires_six_scored_answers(spark):
    best_answers = [
        (224054 + offset, answers[-1])
        for offset, (_, answers) in enumerate(QUESTIONS.values())
    ]
    panels = [best_answers, best_answers[:5], [*best_answers[:5], (224059, "Unsure")]]
    events = [
        make_chart_event(itemid, text, at(hour))
        for hour, panel in enumerate(panels)
        for itemid, text in panel
    ]
    scores_df = braden_rows(make_sources(spark, chartevents=events))
    total_or_unscored_df = scores_df.filter(
        "assessment_category = 'braden_total' OR numerical_value IS NULL"
    )
    expected = [(at(0), 23, None), (at(2), None, "Unsure")]
    assert_rows_equal(
        total_or_unscored_df.select(
            "charttime", "numerical_value", "categorical_value"
        ),
        expected,
    )
    assert scores_df.count() == len(events) + 1


def test_cam_icu_derives_result_from_features(spark):
    mental_status = 228300
    inattention = 228301
    rass_loc = 228302
    thinking = 228303
    altered_loc = 228334
    panels = [
        (
            {mental_status: "Yes", inattention: "Yes (3 errors)", thinking: "Yes"},
            "Positive",
        ),
        ({mental_status: "Yes", inattention: "Yes", rass_loc: "Yes"}, "Positive"),
        (
            {
                mental_status: "Yes",
                inattention: "Yes",
                rass_loc: "Yes",
                altered_loc: "No",
                thinking: "No",
            },
            "Negative",
        ),
        ({mental_status: "Not assessed"}, "Negative"),
        ({mental_status: "Yes", inattention: "Yes"}, None),
        ({thinking: "No"}, None),
    ]
    events = [
        make_chart_event(itemid, text, at(hour))
        for hour, (answers, _) in enumerate(panels)
        for itemid, text in answers.items()
    ]
    totals_df = cam_icu_rows(make_sources(spark, chartevents=events)).filter(
        "assessment_category = 'cam_total'"
    )
    expected = [(at(hour), result) for hour, (_, result) in enumerate(panels) if result]
    assert_rows_equal(totals_df.select("charttime", "categorical_value"), expected)


def test_breathing_trials_separate_outcomes_from_reasons(spark):
    events = [
        make_chart_event(224717, "Yes"),
        make_chart_event(224717, "No"),
        make_chart_event(224717, "yes"),
        make_chart_event(224833, "No"),
    ]
    trials_df = breathing_trial_rows(make_sources(spark, chartevents=events))
    expected = [("Pass", None), ("Fail", None), (None, None), (None, "No")]
    assert_rows_equal(trials_df.select("categorical_value", "text_value"), expected)


def test_cpot_scores_by_first_matching_keyword(spark):
    events = [
        make_chart_event(229691, "Very Tense"),
        make_chart_event(229691, "Very rigid"),
        make_chart_event(229695, "normal"),
        make_chart_event(229698, "?"),
    ]
    sources = make_sources(spark, chartevents=events)
    expected = [
        ("cpot_muscle", 1),
        ("cpot_muscle", 2),
        ("cpot_vocalization", 1),
        ("cpot_facial", None),
    ]
    assert_rows_equal(
        cpot_rows(sources).select("assessment_category", "numerical_value"), expected
    )
    zero_based_df = cpot_rows(sources, [CpotComponent("Vocal", "voice", {"normal": 0})])
    assert_rows_equal(
        zero_based_df.select("assessment_category", "numerical_value"), [("voice", 0)]
    )
