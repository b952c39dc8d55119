"""DuckDB SQL queries for the analysis tables."""

from wardloom.functions.sql import (
    hours_between,
    round_to_hundredths,
    resolving_repeated_hour,
    to_utc,
)
from wardloom.sources.sql import routed_events_sql, sheet
from wardloom.tables import sql as tables
from wardloom.tables.schemas import RESPIRATORY_SETTING_COLUMNS

VITALS_SUMMARY = f"""
    SELECT hospitalization_id, vital_category, count(*) AS reading_count, min(vital_value) AS min_value,
           avg(vital_value) AS mean_value, max(vital_value) AS max_value, min(recorded_dttm) AS first_dttm,
           max(recorded_dttm) AS last_dttm
    FROM ({tables.VITALS_SQL}) WHERE vital_value IS NOT NULL GROUP BY ALL
"""


def _aggregate_per_vital(agg_func: str, suffix: str, signs: tuple[str, ...]) -> str:
    columns = [
        f"{agg_func}(vital_value) FILTER (vital_category = '{sign}') AS {sign}_{suffix}"
        for sign in signs
    ]
    return ", ".join(columns)


_HOURLY_VITAL_SIGNS = (
    "heart_rate",
    "respiratory_rate",
    "sbp",
    "dbp",
    "map",
    "spo2",
    "temp_c",
)

HOURLY_VITALS = f"""
    SELECT hospitalization_id, date_trunc('hour', recorded_dttm) AS hour_dttm, count(*) AS reading_count,
           {_aggregate_per_vital("avg", "mean", _HOURLY_VITAL_SIGNS)}
    FROM ({tables.VITALS_SQL})
    WHERE recorded_dttm IS NOT NULL AND vital_value IS NOT NULL AND vital_category IN {_HOURLY_VITAL_SIGNS}
    GROUP BY ALL
"""

FILLED_RESPIRATORY_SETTINGS = f"""
    WITH carried AS (
        SELECT *, last_value(device_category IGNORE NULLS) OVER (PARTITION BY hadm_id ORDER BY event_time) AS device
        FROM ({tables.RESPIRATORY_SNAPSHOTS_SQL})
    ), marked AS (
        SELECT *, row_number() OVER history = 1 OR device IS DISTINCT FROM lag(device) OVER history AS begins
        FROM carried WINDOW history AS (PARTITION BY hadm_id ORDER BY event_time)
    ), numbered AS (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY hadm_id ORDER BY event_time) AS segment_no FROM marked
    )
    SELECT hadm_id, event_time, segment_no, device AS device_category,
           last_value(mode_category IGNORE NULLS) OVER segment AS mode_category,
           last_value(fio2_set IGNORE NULLS) OVER segment AS fio2_set,
           last_value(lpm_set IGNORE NULLS) OVER segment AS lpm_set,
           last_value(peep_set IGNORE NULLS) OVER segment AS peep_set,
           last_value(tidal_volume_set IGNORE NULLS) OVER segment AS tidal_volume_set
    FROM numbered WINDOW segment AS (PARTITION BY hadm_id, segment_no ORDER BY event_time)
"""

VENTILATION_EPISODES = f"""
    WITH instants AS (
        SELECT hospitalization_id, recorded_dttm AS t, bool_or(device_category = 'IMV') AS ventilated,
               bool_or(tracheostomy) AS flagged
        FROM ({tables.RESPIRATORY_SUPPORT_SQL}) WHERE recorded_dttm IS NOT NULL AND device_category IS NOT NULL
        GROUP BY ALL
    ), marked AS (
        SELECT *, coalesce(NOT lag(ventilated) OVER history OR t > lag(t) OVER history + INTERVAL 24 HOUR, true)
                  AS begins
        FROM instants WINDOW history AS (PARTITION BY hospitalization_id ORDER BY t)
    ), numbered AS (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY hospitalization_id ORDER BY t) AS episode_no
        FROM marked WHERE ventilated
    )
    SELECT hospitalization_id, episode_no, min(t) AS start_dttm, max(t) AS end_dttm,
           {hours_between("min(t)", "max(t)")} AS hours, count(*) AS instant_count, bool_or(flagged) AS tracheostomy
    FROM numbered GROUP BY hospitalization_id, episode_no
"""

OXYGENATION_RATIO = f"""
    SELECT l.hospitalization_id, lab_collect_dttm, lab_result_dttm, lab_value_numeric AS po2,
           recorded_dttm AS fio2_dttm, fio2_set, lab_value_numeric / fio2_set AS ratio
    FROM ({tables.LABS_SQL}) l LEFT JOIN ({tables.RESPIRATORY_SUPPORT_SQL}) r
      ON r.hospitalization_id = l.hospitalization_id AND fio2_set IS NOT NULL
     AND recorded_dttm BETWEEN lab_collect_dttm - INTERVAL 4 HOUR AND lab_collect_dttm
    WHERE lab_category = 'po2_arterial' AND lab_collect_dttm IS NOT NULL AND lab_value_numeric IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.hospitalization_id, lab_collect_dttm, lab_result_dttm, lab_value_numeric
        ORDER BY recorded_dttm DESC, fio2_set DESC) = 1
"""

VENTILATOR_SETTING_HISTOGRAMS = f"""
    WITH ranged AS (
        SELECT device_category, mode_category, variable, x, min(x) OVER same AS low, max(x) OVER same AS high
        FROM (UNPIVOT ({tables.RESPIRATORY_SUPPORT_SQL}) ON {", ".join(RESPIRATORY_SETTING_COLUMNS)} INTO NAME variable VALUE x)
        WHERE device_category IS NOT NULL AND variable <> 'mean_airway_pressure_obs'
        WINDOW same AS (PARTITION BY device_category, mode_category, variable)
    )
    SELECT device_category, mode_category, variable,
           CAST(if(low = high, 1, least(floor(20 * (x - low) / (high - low)) + 1, 20)) AS INTEGER) AS bin,
           low, high, count(*) AS value_count
    FROM ranged GROUP BY ALL
"""


def _join_procedures_to_readings(
    procedure_itemid: int, reading_itemid: int, buffer_hours: int, how: str = "INNER"
) -> str:
    """Return a range join of procedures (``p``) to readings (``c``), with ``reading_no`` as each reading's row ID."""
    return f"""
        (SELECT * FROM procedureevents WHERE itemid = {procedure_itemid}) p {how} JOIN
        (SELECT *, row_number() OVER () AS reading_no FROM chartevents WHERE itemid = {reading_itemid}) c
        ON c.hadm_id = p.hadm_id
        AND charttime BETWEEN starttime - INTERVAL {buffer_hours} HOUR AND endtime + INTERVAL {buffer_hours} HOUR"""


HEMODIALYSIS_OUTPUT_RATES = f"""
    SELECT orderid, p.hadm_id, charttime,
           CASE WHEN p.valueuom = 'min' THEN {round_to_hundredths("p.value / 60")} ELSE p.value END AS run_hours,
           valuenum AS output, {round_to_hundredths("valuenum / nullif(run_hours, 0)")} AS output_per_hour
    FROM {_join_procedures_to_readings(225441, 226499, 0)}
"""

MATCHED_CRRT_READINGS = f"""
    SELECT coalesce(p.hadm_id, c.hadm_id) AS hadm_id, orderid, starttime, endtime, charttime, valuenum,
           CASE WHEN reading_no IS NULL THEN 'session_only' WHEN orderid IS NULL THEN 'reading_only' ELSE 'both' END
           AS presence
    FROM {_join_procedures_to_readings(225802, 226457, 1, "FULL")}
"""

UNMATCHED_DIALYSIS_RECORDS = f"""
    SELECT if(orderid IS NULL, 'reading', 'run') AS kind, coalesce(p.hadm_id, c.hadm_id) AS hadm_id, orderid,
           coalesce(starttime, charttime) AS from_time, coalesce(endtime, charttime) AS to_time,
           coalesce(p.value, valuenum) AS value_number
    FROM {_join_procedures_to_readings(225441, 226499, 0, "FULL")} WHERE orderid IS NULL OR reading_no IS NULL
"""

DIALYSIS_MATCH_RATES = " UNION ALL ".join(
    f"""SELECT CAST({procedure_itemid} AS BIGINT) AS procedure_itemid, CAST({reading_itemid} AS BIGINT) AS reading_itemid,
               {buffer_hours} AS buffer_hours, count(DISTINCT orderid) AS procedures, count(DISTINCT reading_no) AS readings,
               count(DISTINCT orderid) FILTER (reading_no IS NOT NULL) AS matched_procedures,
               count(DISTINCT reading_no) FILTER (claims > 0) AS matched_readings,
               count(DISTINCT reading_no) FILTER (claims > 1) AS multi_matched_readings,
               matched_procedures / nullif(procedures, 0) AS procedure_match_rate,
               matched_readings / nullif(readings, 0) AS reading_match_rate
        FROM (SELECT orderid, reading_no, count(orderid) OVER (PARTITION BY reading_no) AS claims
              FROM {_join_procedures_to_readings(procedure_itemid, reading_itemid, buffer_hours, "FULL")})"""
    for procedure_itemid, reading_itemid, buffer_hours in (
        (225441, 226499, 0),
        (225802, 226457, 1),
        (225441, 226457, 1),
    )
)

ALIGNED_DIALYSIS_SERIES = """
    SELECT hadm_id, charttime, l.valuenum AS dialysate_rate, r.valuenum AS ultrafiltrate,
           CASE WHEN r.itemid IS NULL THEN 'left_only' WHEN l.itemid IS NULL THEN 'right_only' ELSE 'both' END
           AS presence
    FROM (SELECT * FROM chartevents WHERE itemid = 224154) l
    FULL JOIN (SELECT * FROM chartevents WHERE itemid = 226457) r USING (hadm_id, charttime)
"""

CRRT_VARYING_DIALYSATE = f"""
    SELECT orderid, p.hadm_id, count(valuenum) AS reading_count, count(DISTINCT valuenum) AS rate_count,
           min(valuenum) AS min_rate, max(valuenum) AS max_rate
    FROM {_join_procedures_to_readings(225802, 224154, 1)} GROUP BY orderid, p.hadm_id HAVING rate_count > 1
"""

DIALYSIS_VALUE_HISTOGRAMS = """
    WITH clipped AS (
        SELECT itemid, least(valuenum, if(itemid = 226457, 1000, 6000)) AS x
        FROM chartevents WHERE itemid IN (226457, 224154) AND valuenum IS NOT NULL
    ), bins AS (
        SELECT itemid, CAST(unnest(range(1, 11)) AS INTEGER) AS bin, min(x) AS low, max(x) AS high
        FROM clipped GROUP BY itemid
    )
    SELECT itemid, bin, low, high,
           count(*) FILTER (bin = if(low = high, 1, least(floor(10 * (x - low) / (high - low)) + 1, 10))) AS value_count
    FROM bins JOIN clipped USING (itemid) GROUP BY itemid, bin, low, high
"""

_VASOACTIVE_PERIODS = f"""
    SELECT *, lead(admin_dttm, 1, admin_dttm) OVER (PARTITION BY hospitalization_id, med_category ORDER BY admin_dttm)
              AS until_dttm
    FROM (
        SELECT * FROM ({tables.MEDICATION_ADMIN_CONTINUOUS_SQL}) WHERE med_group = 'vasoactives' AND admin_dttm IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY hospitalization_id, med_category, admin_dttm ORDER BY med_dose DESC, med_dose_unit) = 1
    )
    QUALIFY med_dose > 0
"""

VASOACTIVE_EXPOSURE = f"""
    SELECT hospitalization_id, med_category, med_dose_unit, min(admin_dttm) AS first_dttm,
           sum({hours_between("admin_dttm", "until_dttm")}) AS running_hours,
           sum(med_dose * {hours_between("admin_dttm", "until_dttm")}) AS dose_hours, max(med_dose) AS peak_dose
    FROM ({_VASOACTIVE_PERIODS}) GROUP BY ALL
"""

DAILY_DELIRIUM_COMA_STATUS = f"""
    SELECT *, CASE WHEN cam_positive > 0 THEN 'delirium' WHEN rass_max <= -4 THEN 'coma'
                   WHEN cam_negative > 0 THEN 'clear' ELSE 'unassessed' END AS status
    FROM (
        SELECT hospitalization_id, CAST(recorded_dttm AS DATE) AS utc_date,
               min(numerical_value) FILTER (assessment_category = 'RASS') AS rass_min,
               max(numerical_value) FILTER (assessment_category = 'RASS') AS rass_max,
               min(numerical_value) FILTER (assessment_category = 'gcs_total') AS gcs_min,
               count(*) FILTER (categorical_value = 'Positive') AS cam_positive,
               count(*) FILTER (categorical_value = 'Negative') AS cam_negative
        FROM ({tables.PATIENT_ASSESSMENTS_SQL})
        WHERE recorded_dttm IS NOT NULL AND assessment_category IN ('RASS', 'gcs_total', 'cam_total') GROUP BY ALL
    )
"""

PRONE_BY_CALENDAR_BAND = f"""
    SELECT band AS band_start_year, band + 2 AS band_end_year, count(*) AS position_rows,
           count(*) FILTER (position_category = 'prone') AS prone_rows,
           count(DISTINCT hospitalization_id) FILTER (position_category = 'prone') AS prone_hospitalizations
    FROM (
        SELECT *, CASE WHEN regexp_full_match(left(anchor_year_group, 4), '[0-9]{{4}}')
                       THEN CAST(CAST(left(anchor_year_group, 4) AS INTEGER) + year(recorded_dttm) - anchor_year
                                 AS INTEGER) END AS band
        FROM ({tables.POSITION_SQL}) LEFT JOIN admissions ON CAST(hadm_id AS VARCHAR) = hospitalization_id
        LEFT JOIN patients USING (subject_id)
    ) GROUP BY band
"""

ICU_EPISODES_AND_RETURNS = f"""
    WITH moves AS (
        SELECT t.*, category, detail, count(*) FILTER (category IS DISTINCT FROM 'icu')
               OVER (PARTITION BY hadm_id ORDER BY intime, transfer_id) AS breaks
        FROM transfers t LEFT JOIN {sheet("care_units")} ON lookup_key = careunit
        WHERE hadm_id IS NOT NULL AND intime IS NOT NULL AND careunit IS DISTINCT FROM 'UNKNOWN'
    ), episodes AS (
        SELECT hadm_id, row_number() OVER (PARTITION BY hadm_id ORDER BY breaks) AS episode_no,
               min(intime) AS start_time, last(outtime ORDER BY intime, transfer_id) AS end_time,
               first(detail ORDER BY intime, transfer_id) AS location_type, count(*) AS transfer_count
        FROM moves WHERE category = 'icu' GROUP BY hadm_id, breaks
    )
    SELECT e.*, {hours_between("p.end_time", "e.start_time")} AS hours_since_previous,
           coalesce(hours_since_previous <= 48, false) AS returned_within_48h
    FROM episodes e LEFT JOIN episodes p ON p.hadm_id = e.hadm_id AND p.episode_no = e.episode_no - 1
"""

LINKED_HOSPITALIZATIONS = """
    WITH RECURSIVE spans AS (
        SELECT hadm_id, subject_id, admittime, if(dischtime > admittime, dischtime, admittime) AS endtime
        FROM admissions
    ), links AS (
        SELECT a.hadm_id AS one, b.hadm_id AS other FROM spans a JOIN spans b USING (subject_id)
        WHERE a.admittime <= b.endtime + INTERVAL 6 HOUR AND b.admittime <= a.endtime + INTERVAL 6 HOUR
    ), reach AS (
        SELECT * FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
    )
    SELECT CAST(one AS VARCHAR) AS hospitalization_id, CAST(subject_id AS VARCHAR) AS patient_id,
           CAST(first(hadm_id ORDER BY admittime, hadm_id) AS VARCHAR) AS hospitalization_joined_id,
           count(*) AS chain_size, min(admittime) AS chain_start, max(endtime) AS chain_end
    FROM reach JOIN spans ON hadm_id = other GROUP BY one, subject_id
"""

_MEDIAN_VITALS = ("heart_rate", "respiratory_rate", "map", "spo2", "temp_c")

ICU_FIRST_DAY_FEATURES = f"""
    WITH stays AS (
        SELECT stay_id, CAST(hadm_id AS VARCHAR) AS hospitalization_id, {to_utc("intime")} AS entered FROM icustays
    ), medians AS (
        SELECT stay_id, {_aggregate_per_vital("median", "median", _MEDIAN_VITALS)}
        FROM stays JOIN ({tables.VITALS_SQL}) USING (hospitalization_id)
        WHERE recorded_dttm >= entered AND recorded_dttm < entered + INTERVAL 24 HOUR GROUP BY stay_id
    ), extremes AS (
        SELECT stay_id, max(lab_value_numeric) FILTER (lab_category = 'lactate') AS lactate_max,
               max(lab_value_numeric) FILTER (lab_category = 'creatinine') AS creatinine_max,
               min(lab_value_numeric) FILTER (lab_category = 'platelet_count') AS platelet_count_min
        FROM stays JOIN ({tables.LABS_SQL}) USING (hospitalization_id)
        WHERE lab_collect_dttm >= entered AND lab_collect_dttm < entered + INTERVAL 24 HOUR GROUP BY stay_id
    )
    SELECT s.stay_id, s.hadm_id, s.subject_id, anchor_age + year(admittime) - anchor_year AS age,
           CASE WHEN a.hadm_id IS NOT NULL THEN deathtime IS NOT NULL END AS died,
           medians.* EXCLUDE (stay_id), extremes.* EXCLUDE (stay_id)
    FROM icustays s LEFT JOIN admissions a ON a.hadm_id = s.hadm_id LEFT JOIN patients p ON p.subject_id = a.subject_id
    LEFT JOIN medians ON medians.stay_id = s.stay_id LEFT JOIN extremes ON extremes.stay_id = s.stay_id
"""

_ICU_DAYS = f"""
    WITH last_events AS (
        SELECT stay_id, max({to_utc("charttime")}) AS last_event
        FROM (SELECT stay_id, charttime FROM chartevents UNION ALL SELECT stay_id, charttime FROM outputevents)
        GROUP BY ALL
    ), stays AS (
        SELECT stay_id, hadm_id, {to_utc("intime")} AS entered, {to_utc("outtime")} AS exited,
               coalesce(exited < entered, true) AS is_open, if(is_open, last_event, exited) AS ended
        FROM icustays LEFT JOIN last_events USING (stay_id)
    )
    SELECT *, CAST(row_number() OVER (PARTITION BY stay_id ORDER BY start_dttm) AS INTEGER) AS icu_day,
           start_dttm + INTERVAL 24 HOUR AS next_dttm, coalesce(ended >= next_dttm, false) AS full_day
    FROM (SELECT *, unnest(generate_series(entered, greatest(entered, ended), INTERVAL 24 HOUR)) AS start_dttm
          FROM stays)
    WHERE is_open OR start_dttm = entered OR start_dttm < ended
"""

DAILY_FLUID_BALANCE = resolving_repeated_hour(f"""
    WITH given AS (
        SELECT DISTINCT * EXCLUDE (storetime), epoch_us({to_utc("starttime")}) AS a, epoch_us({to_utc("endtime")}) AS b
        FROM {routed_events_sql("inputevents")} WHERE lower(amountuom) = 'ml' AND amount >= 0
    ), collected AS (
        SELECT DISTINCT * EXCLUDE (storetime), {to_utc("charttime")} AS t
        FROM {routed_events_sql("outputevents")} WHERE lower(valueuom) = 'ml' AND value >= 0
    ), stay_days AS ({_ICU_DAYS}), intake AS (
        SELECT stay_id, icu_day, sum(amount * if(
            b > a, (least(b, epoch_us(next_dttm)) - greatest(a, epoch_us(start_dttm))) / (b - a), 1)) AS intake_ml
        FROM stay_days JOIN given USING (stay_id)
        WHERE a < epoch_us(next_dttm) AND (a >= epoch_us(start_dttm) OR b > epoch_us(start_dttm)) GROUP BY ALL
    ), output AS (
        SELECT stay_id, icu_day, sum(value) AS output_ml, sum(value) FILTER (itemid = 360001) AS urine_ml
        FROM stay_days JOIN collected USING (stay_id) WHERE t >= start_dttm AND t < next_dttm GROUP BY ALL
    )
    SELECT stay_id, hadm_id, icu_day, start_dttm AS day_start_dttm, full_day, intake_ml, output_ml, urine_ml,
           round(coalesce(intake_ml, 0) - coalesce(output_ml, 0), 9) AS balance_ml
    FROM stay_days LEFT JOIN intake USING (stay_id, icu_day) LEFT JOIN output USING (stay_id, icu_day)
""")


def _standardize_doses_sql(doses_query: str, tiers_table: str) -> str:
    return f"""
        WITH units AS (
            SELECT amount || body || period AS unit, kind, size / minutes AS size, body <> '' AS per_kg
            FROM (VALUES ('mcg', 0, 1e0), ('mg', 0, 1e3), ('g', 0, 1e6), ('units', 1, 1e0), ('ml', 2, 1e0))
                 a(amount, kind, size), (VALUES (''), ('/kg')) b(body),
                 (VALUES ('/min', 1), ('/h', 60)) p(period, minutes)
        ), weights AS (
            SELECT hospitalization_id, recorded_dttm, max(vital_value) AS kg FROM ({tables.VITALS_SQL})
            WHERE vital_category = 'weight_kg' AND vital_value > 0 AND recorded_dttm IS NOT NULL GROUP BY ALL
        ), weighed AS (
            SELECT *, (SELECT coalesce(arg_max(kg, recorded_dttm) FILTER (recorded_dttm <= admin_dttm),
                                       arg_min(kg, recorded_dttm) FILTER (recorded_dttm > admin_dttm))
                       FROM weights w WHERE w.hospitalization_id = d.hospitalization_id) AS weight_kg
            FROM ({doses_query}) d
        )
        SELECT d.*, dose_unit AS standard_unit,
               if(g.kind = w.kind, med_dose * g.size / w.size, NULL)
               * CASE WHEN g.per_kg = w.per_kg THEN 1 WHEN g.per_kg THEN weight_kg ELSE 1 / weight_kg END
               AS standard_dose,
               CASE WHEN med_dose IS NULL THEN 'no_dose' WHEN dose_unit IS NULL THEN 'no_standard'
                    WHEN standard_dose IS NOT NULL THEN 'ok' WHEN g.kind = w.kind THEN 'no_weight' ELSE 'bad_unit'
               END AS status,
               CASE WHEN coalesce(med_dose, 0) <= 0 THEN NULL WHEN standard_dose > four_above + 1e-9 THEN 4
                    WHEN standard_dose > three_above + 1e-9 THEN 3 ELSE CAST(base_points AS INTEGER) END AS tier_points
        FROM weighed d
        LEFT JOIN (FROM {tiers_table} QUALIFY line_no = max(line_no) OVER (PARTITION BY med_category)) USING (med_category)
        LEFT JOIN units g ON g.unit = lower(trim(med_dose_unit, ' '))
        LEFT JOIN units w ON w.unit = lower(trim(dose_unit, ' '))
    """


STANDARDIZED_MEDICATION_DOSES = _standardize_doses_sql(
    f"""SELECT hospitalization_id, admin_dttm, med_category, med_dose, med_dose_unit
        FROM ({tables.MEDICATION_ADMIN_CONTINUOUS_SQL})""",
    "dose_tiers",
)

_ALL_TIERS = """(
    FROM dose_tiers UNION ALL VALUES
    (0, 'dobutamine', 'mcg/kg/min', 2, NULL, NULL), (0, 'dopamine', 'mcg/kg/min', 2, 5, 15),
    (0, 'epinephrine', 'mcg/kg/min', 3, NULL, 0.1), (0, 'norepinephrine', 'mcg/kg/min', 3, NULL, 0.1))"""

DAILY_ORGAN_FAILURE_SCORE = resolving_repeated_hour(f"""
    WITH days AS (
        SELECT stay_id, CAST(hadm_id AS VARCHAR) AS hospitalization_id, icu_day, start_dttm,
               if(is_open, next_dttm, least(next_dttm, ended)) AS end_dttm
        FROM ({_ICU_DAYS})
    ), urine AS (
        SELECT stay_id, icu_day, urine_ml FROM ({DAILY_FLUID_BALANCE}) WHERE full_day
    ), devices AS (
        SELECT hospitalization_id, recorded_dttm, bool_or(device_category IN ('IMV', 'NIPPV', 'CPAP')) AS supports
        FROM ({tables.RESPIRATORY_SUPPORT_SQL}) WHERE device_category IS NOT NULL AND recorded_dttm IS NOT NULL
        GROUP BY ALL
    ), measured AS (
        SELECT hospitalization_id, recorded_dttm AS t, vital_category AS what, vital_value AS x FROM ({tables.VITALS_SQL})
        UNION ALL SELECT hospitalization_id, lab_collect_dttm, lab_category, lab_value_numeric FROM ({tables.LABS_SQL})
        UNION ALL SELECT hospitalization_id, recorded_dttm, assessment_category, numerical_value
                  FROM ({tables.PATIENT_ASSESSMENTS_SQL})
        UNION ALL SELECT o.hospitalization_id, lab_collect_dttm,
                         if(supports AND recorded_dttm >= lab_collect_dttm - INTERVAL 24 HOUR, 'aided', 'unaided'),
                         ratio
                  FROM ({OXYGENATION_RATIO}) o ASOF LEFT JOIN devices d
                    ON d.hospitalization_id = o.hospitalization_id AND lab_collect_dttm >= recorded_dttm
    ), worst AS (
        SELECT stay_id, icu_day, min(x) FILTER (what = 'aided') AS aided,
               min(x) FILTER (what IN ('aided', 'unaided')) AS ratio,
               min(x) FILTER (what = 'platelet_count') AS platelets,
               max(x) FILTER (what = 'bilirubin_total') AS bilirubin, min(x) FILTER (what = 'map') AS pressure,
               min(x) FILTER (what = 'gcs_total') AS coma, max(x) FILTER (what = 'creatinine') AS creatinine
        FROM days JOIN measured USING (hospitalization_id) WHERE t >= start_dttm AND t < end_dttm AND x > 0
        GROUP BY ALL
    ), infused AS (
        SELECT stay_id, icu_day, max(coalesce(tier_points, 2)) AS drug_points, bool_or(status <> 'ok') AS unconverted
        FROM days JOIN ({_standardize_doses_sql(_VASOACTIVE_PERIODS, _ALL_TIERS)}) USING (hospitalization_id)
        WHERE greatest(admin_dttm, start_dttm) < end_dttm AND (until_dttm > start_dttm OR admin_dttm >= start_dttm)
        GROUP BY ALL
    ), scored AS (
        SELECT days.*,
            CASE WHEN aided < 100 THEN 4 WHEN aided < 200 THEN 3 WHEN ratio < 300 THEN 2 WHEN ratio < 400 THEN 1
                 WHEN ratio > 0 THEN 0 END AS respiration_score,
            CASE WHEN platelets < 20 THEN 4 WHEN platelets < 50 THEN 3 WHEN platelets < 100 THEN 2
                 WHEN platelets < 150 THEN 1 WHEN platelets > 0 THEN 0 END AS coagulation_score,
            CASE WHEN bilirubin >= 12 THEN 4 WHEN bilirubin >= 6 THEN 3 WHEN bilirubin >= 2 THEN 2
                 WHEN bilirubin >= 1.2e0 THEN 1 WHEN bilirubin > 0 THEN 0 END AS liver_score,
            coalesce(drug_points, CAST(pressure < 70 AS INTEGER)) AS cardiovascular_score,
            CASE WHEN coma < 6 THEN 4 WHEN coma < 10 THEN 3 WHEN coma < 13 THEN 2 WHEN coma < 15 THEN 1
                 WHEN coma > 0 THEN 0 END AS nervous_system_score,
            CASE WHEN creatinine >= 5 OR urine_ml < 200 THEN 4 WHEN creatinine >= 3.5 OR urine_ml < 500 THEN 3
                 WHEN creatinine >= 2 THEN 2 WHEN creatinine >= 1.2e0 THEN 1 WHEN creatinine > 0 OR urine_ml > 0 THEN 0
            END AS renal_score, unconverted
        FROM days LEFT JOIN worst USING (stay_id, icu_day) LEFT JOIN infused USING (stay_id, icu_day)
        LEFT JOIN urine USING (stay_id, icu_day)
    )
    SELECT * EXCLUDE (scores, unconverted), CAST(coalesce(list_sum(scores), 0) AS INTEGER) AS total_score,
           CAST(list_count(scores) AS INTEGER) AS systems_assessed, unconverted IS TRUE AS has_unconverted_dose
    FROM (SELECT *, [respiration_score, coagulation_score, liver_score, cardiovascular_score, nervous_system_score,
                     renal_score] AS scores FROM scored)
""")

# Panel column -> (source table, time column, value column, filter condition, max age in hours or None for no limit).
_FEATURE_SPECS = {
    **{
        sign: (
            "vitals",
            "recorded_dttm",
            "vital_value",
            f"vital_category = '{sign}'",
            4,
        )
        for sign in ("heart_rate", "respiratory_rate", "map", "spo2", "temp_c")
    },
    "lactate": (
        "labs",
        "lab_result_dttm",
        "lab_value_numeric",
        "lab_category = 'lactate'",
        24,
    ),
    "creatinine": (
        "labs",
        "lab_result_dttm",
        "lab_value_numeric",
        "lab_category = 'creatinine'",
        24,
    ),
    "gcs_total": (
        "assessments",
        "recorded_dttm",
        "numerical_value",
        "assessment_category = 'gcs_total'",
        24,
    ),
    "rass": (
        "assessments",
        "recorded_dttm",
        "numerical_value",
        "assessment_category = 'RASS'",
        24,
    ),
    "device_category": ("support", "recorded_dttm", "device_category", "true", None),
    "fio2_set": ("support", "recorded_dttm", "fio2_set", "true", None),
    "position_category": (
        "positions",
        "recorded_dttm",
        "position_category",
        "true",
        None,
    ),
}


def _as_of_join(
    name: str,
    table: str,
    time_col: str,
    value_col: str,
    condition: str,
    max_age_hours: int | None,
) -> str:
    return f"""
        ASOF LEFT JOIN (
            SELECT hospitalization_id AS {name}_id, {time_col} AS {name}_dttm, max({value_col}) AS {name}_value,
                   {f"{time_col} + INTERVAL {max_age_hours} HOUR" if max_age_hours else "TIMESTAMP 'infinity'"} AS {name}_until
            FROM {table} WHERE {condition} AND {value_col} IS NOT NULL AND {time_col} IS NOT NULL GROUP BY 1, 2
        ) ON {name}_id = CAST(hadm_id AS VARCHAR) AND as_of_dttm > {name}_dttm"""


ICU_POINT_IN_TIME_PANEL = f"""
    WITH vitals AS MATERIALIZED ({tables.VITALS_SQL}), labs AS MATERIALIZED ({tables.LABS_SQL}),
    assessments AS MATERIALIZED ({tables.PATIENT_ASSESSMENTS_SQL}), support AS MATERIALIZED ({tables.RESPIRATORY_SUPPORT_SQL}),
    positions AS ({tables.POSITION_SQL}), stay_hours AS MATERIALIZED (
        SELECT stay_id, hadm_id, icu_day AS icu_hour, next_dttm AS as_of_dttm
        FROM ({resolving_repeated_hour(_ICU_DAYS).replace("INTERVAL 24 HOUR", "INTERVAL 1 HOUR")})
    ), drugs AS (
        SELECT hospitalization_id, admin_dttm, max(med_dose) AS dose,
               lead(admin_dttm, 1, 'infinity') OVER (PARTITION BY hospitalization_id, med_category ORDER BY admin_dttm)
               AS next_dttm
        FROM ({tables.MEDICATION_ADMIN_CONTINUOUS_SQL}) WHERE med_group = 'vasoactives' AND admin_dttm IS NOT NULL
        GROUP BY hospitalization_id, med_category, admin_dttm
    )
    SELECT stay_id, hadm_id, icu_hour, as_of_dttm,
           {", ".join(f"if(as_of_dttm <= {name}_until, {name}_value, NULL) AS {name}" for name in _FEATURE_SPECS)},
           (SELECT CAST(count(*) AS INTEGER) FROM drugs
            WHERE hospitalization_id = CAST(hadm_id AS VARCHAR) AND dose > 0
              AND admin_dttm < as_of_dttm AND as_of_dttm <= next_dttm) AS vasoactive_count
    FROM stay_hours {"".join(_as_of_join(name, *spec) for name, spec in _FEATURE_SPECS.items())}
"""

CHARTING_PER_LOCATION = f"""
    SELECT transfer_id, t.hadm_id, careunit, category AS location_category, intime, outtime,
           count(charttime) AS event_count, count(DISTINCT charttime) AS charted_times,
           min(charttime) AS first_charttime, max(charttime) AS last_charttime
    FROM transfers t LEFT JOIN {sheet("care_units")} ON lookup_key = careunit
    LEFT JOIN chartevents c ON c.hadm_id = t.hadm_id AND charttime >= intime
                           AND charttime < coalesce(outtime, 'infinity')
    WHERE t.hadm_id IS NOT NULL AND careunit <> 'UNKNOWN' AND intime IS NOT NULL GROUP BY ALL
"""
