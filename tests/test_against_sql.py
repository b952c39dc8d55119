"""Every job with an exact result returns the same columns and rows as its plain SQL formulation."""

import pytest

from tests.comparison import assert_matches_sql
from wardloom.analysis import (
    cohort,
    delirium,
    dialysis,
    doses,
    fluids,
    infusions,
    locations,
    organ_failure,
    panel,
    pathways,
    proning,
    ventilation,
    vitals,
)
from wardloom.analysis import sql as analysis_sql
from wardloom.concurrency import run_concurrently
from wardloom.discovery import profiles, search, suggestions, value_counts
from wardloom.discovery import sql as discovery_sql
from wardloom.plans import builds, cohorts, runner
from wardloom.plans import sql as plan_sql
from wardloom.quality import (
    completeness,
    conflicts,
    demographics,
    mappings,
    outliers,
    times,
    validation,
)
from wardloom.quality import sql as quality_sql
from wardloom.scores import braden, breathing_trials, cam_icu, cpot, gcs, rass
from wardloom.scores import sql as score_sql
from wardloom.sources import extracts
from wardloom.sources import sql as source_sql
from wardloom.tables import labs, medications, respiratory
from wardloom.tables import sql as table_sql

SQL_BY_JOB = {
    builds.build_patient: table_sql.PATIENT_SQL,
    builds.build_hospitalization: table_sql.HOSPITALIZATION_SQL,
    builds.build_adt: table_sql.ADT_SQL,
    builds.build_adt_with_location_type: table_sql.ADT_WITH_LOCATION_TYPE_SQL,
    builds.build_vitals: table_sql.VITALS_SQL,
    builds.build_labs: table_sql.LABS_SQL,
    builds.build_patient_assessments: table_sql.PATIENT_ASSESSMENTS_SQL,
    builds.build_respiratory_support: table_sql.RESPIRATORY_SUPPORT_SQL,
    builds.build_medication_admin_continuous: table_sql.MEDICATION_ADMIN_CONTINUOUS_SQL,
    builds.build_position: table_sql.POSITION_SQL,
    builds.build_crrt_events: table_sql.CRRT_EVENTS_SQL,
    runner.run_selected_builds: plan_sql.FULL_RUN_REPORT,
    extracts.mapping_lookups: source_sql.MAPPING_LOOKUPS,
    extracts.local_time_to_utc: source_sql.LOCAL_TIME_TO_UTC,
    extracts.extract_item_events: source_sql.EXTRACT_ITEM_EVENTS,
    extracts.sequence_chart_events: source_sql.SEQUENCE_CHART_EVENTS,
    labs.lab_comment_values: table_sql.LAB_COMMENT_VALUES_SQL,
    respiratory.resolve_respiratory_events: table_sql.DEDUPLICATED_RESPIRATORY_EVENTS_SQL,
    medications.infusion_dose_timeline: table_sql.INFUSION_DOSE_TIMELINE_SQL,
    gcs.gcs_scores: score_sql.GCS_SCORES,
    rass.rass_scores: score_sql.RASS_SCORES,
    braden.braden_scores: score_sql.BRADEN_SCORES,
    cam_icu.cam_icu_results: score_sql.CAM_ICU_RESULTS,
    breathing_trials.breathing_trial_results: score_sql.BREATHING_TRIAL_RESULTS,
    cpot.cpot_scores: score_sql.CPOT_SCORES,
    search.search_items: discovery_sql.SEARCH_ITEMS,
    search.search_lab_items: discovery_sql.SEARCH_LAB_ITEMS,
    profiles.profile_chart_items: discovery_sql.PROFILE_CHART_ITEMS,
    profiles.profile_procedure_items: discovery_sql.PROFILE_PROCEDURE_ITEMS,
    profiles.profile_datetime_items: discovery_sql.PROFILE_DATETIME_ITEMS,
    profiles.profile_input_items: discovery_sql.PROFILE_INPUT_ITEMS,
    profiles.profile_ingredient_items: discovery_sql.PROFILE_INGREDIENT_ITEMS,
    suggestions.suggest_medication_categories: discovery_sql.SUGGESTED_MEDICATION_CATEGORIES,
    validation.validate_labs: quality_sql.LABS_VALIDATION,
    validation.validate_respiratory_support: quality_sql.RESPIRATORY_SUPPORT_VALIDATION,
    validation.validate_patient_assessments: quality_sql.PATIENT_ASSESSMENTS_VALIDATION,
    validation.validate_core_tables: quality_sql.CORE_TABLES_VALIDATION,
    validation.list_lab_failure_cases: quality_sql.LAB_FAILURE_CASES,
    conflicts.duplicate_chart_events: quality_sql.DUPLICATE_CHART_EVENTS,
    conflicts.lab_result_conflicts: quality_sql.LAB_RESULT_CONFLICTS,
    conflicts.resolve_medication_conflicts: quality_sql.RESOLVED_MEDICATION_CONFLICTS,
    conflicts.assessment_pivot_collisions: quality_sql.ASSESSMENT_PIVOT_COLLISIONS,
    conflicts.overlapping_icu_stays: quality_sql.OVERLAPPING_ICU_STAYS,
    mappings.unmapped_source_values: quality_sql.UNMAPPED_SOURCE_VALUES,
    mappings.name_category_coverage: quality_sql.NAME_CATEGORY_COVERAGE,
    mappings.lab_unit_audit: quality_sql.LAB_UNIT_AUDIT,
    completeness.source_reference_audit: quality_sql.SOURCE_REFERENCE_AUDIT,
    completeness.lab_missing_value_rates: quality_sql.LAB_MISSING_VALUE_RATES,
    completeness.respiratory_null_rates: quality_sql.RESPIRATORY_NULL_RATES,
    completeness.top_unparsed_lab_comments: quality_sql.TOP_UNPARSED_LAB_COMMENTS,
    completeness.unreadable_chart_numbers: quality_sql.UNREADABLE_CHART_NUMBERS,
    times.clock_change_audit: quality_sql.CLOCK_CHANGE_AUDIT,
    times.admissions_after_death: quality_sql.ADMISSIONS_AFTER_DEATH,
    demographics.race_variation_summary: quality_sql.RACE_VARIATION_SUMMARY,
    demographics.multi_race_admissions: quality_sql.MULTI_RACE_ADMISSIONS,
    demographics.informative_race_values: quality_sql.INFORMATIVE_RACE_VALUES,
    outliers.trim_respiratory_outliers: quality_sql.TRIMMED_RESPIRATORY_SETTINGS,
    outliers.iterative_plausibility_limits: quality_sql.PLAUSIBILITY_LIMITS,
    vitals.vitals_summary_per_hospitalization: analysis_sql.VITALS_SUMMARY,
    vitals.hourly_vitals_wide: analysis_sql.HOURLY_VITALS,
    ventilation.fill_respiratory_settings: analysis_sql.FILLED_RESPIRATORY_SETTINGS,
    ventilation.ventilation_episodes: analysis_sql.VENTILATION_EPISODES,
    ventilation.oxygenation_ratio: analysis_sql.OXYGENATION_RATIO,
    ventilation.ventilator_setting_histograms: analysis_sql.VENTILATOR_SETTING_HISTOGRAMS,
    dialysis.hemodialysis_output_rates: analysis_sql.HEMODIALYSIS_OUTPUT_RATES,
    dialysis.match_crrt_readings: analysis_sql.MATCHED_CRRT_READINGS,
    dialysis.unmatched_dialysis_records: analysis_sql.UNMATCHED_DIALYSIS_RECORDS,
    dialysis.dialysis_match_rates: analysis_sql.DIALYSIS_MATCH_RATES,
    dialysis.align_dialysis_series: analysis_sql.ALIGNED_DIALYSIS_SERIES,
    dialysis.crrt_varying_dialysate: analysis_sql.CRRT_VARYING_DIALYSATE,
    dialysis.dialysis_value_histograms: analysis_sql.DIALYSIS_VALUE_HISTOGRAMS,
    infusions.vasoactive_exposure: analysis_sql.VASOACTIVE_EXPOSURE,
    delirium.daily_delirium_coma_status: analysis_sql.DAILY_DELIRIUM_COMA_STATUS,
    proning.prone_by_calendar_band: analysis_sql.PRONE_BY_CALENDAR_BAND,
    pathways.icu_episodes_and_returns: analysis_sql.ICU_EPISODES_AND_RETURNS,
    pathways.link_hospitalizations: analysis_sql.LINKED_HOSPITALIZATIONS,
    cohort.icu_first_day_features: analysis_sql.ICU_FIRST_DAY_FEATURES,
    organ_failure.daily_organ_failure_score: analysis_sql.DAILY_ORGAN_FAILURE_SCORE,
    fluids.daily_fluid_balance: analysis_sql.DAILY_FLUID_BALANCE,
    doses.standardize_medication_doses: analysis_sql.STANDARDIZED_MEDICATION_DOSES,
    extracts.extract_full_item_events: source_sql.FULL_ITEM_EVENTS,
    search.draft_medication_sheet: discovery_sql.MEDICATION_SHEET_DRAFT,
    value_counts.item_value_counts: discovery_sql.ITEM_VALUE_COUNTS,
    builds.build_crrt_therapy: table_sql.CRRT_THERAPY_SQL,
    builds.build_medication_admin_intermittent: table_sql.MEDICATION_ADMIN_INTERMITTENT_SQL,
    extracts.extract_lab_events: source_sql.LAB_EVENTS,
    panel.icu_point_in_time_panel: analysis_sql.ICU_POINT_IN_TIME_PANEL,
    cohorts.export_study_cohort: plan_sql.STUDY_COHORT_REPORT,
    locations.charting_per_location: analysis_sql.CHARTING_PER_LOCATION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_on_ordinary_awkward_and_empty_sources(
    spark, sample_dir, awkward_dir, empty_dir, job
):
    def compare(source_dir: str) -> None:
        assert_matches_sql(job(spark, source_dir), SQL_BY_JOB[job], source_dir)

    run_concurrently(
        spark, compare, [sample_dir, awkward_dir, empty_dir], max_concurrent=3
    )
