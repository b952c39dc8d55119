"""DuckDB SQL queries for the output tables."""

from wardloom.functions.sql import parse_number, round_to_tenths, to_utc
from wardloom.scores.sql import (
    BRADEN_SCORES,
    BREATHING_TRIAL_RESULTS,
    CAM_ICU_RESULTS,
    GCS_SCORES,
    RASS_SCORES,
)
from wardloom.sources.sql import MAPPING_LOOKUPS, routed_events_sql, sheet
from wardloom.tables.schemas import (
    CRRT_NUMERIC_COLUMNS,
    RESPIRATORY_SETTING_COLUMNS,
    RESPIRATORY_TEXT_COLUMNS,
)

_HOSPITALIZATION_ID = "CAST(hadm_id AS VARCHAR) AS hospitalization_id"


def _null_columns_sql(*columns: str) -> str:
    return ", ".join(f"CAST(NULL AS VARCHAR) AS {column}" for column in columns)


ADMISSION_RACES_SQL = f"""
    SELECT a.*, CASE WHEN race IS NULL THEN 'Unknown' ELSE category END AS race_category,
           CASE WHEN race IS NULL THEN 'Unknown' ELSE detail END AS ethnicity_category
    FROM admissions a LEFT JOIN {sheet("race")} ON lookup_key = race
"""

PATIENT_SQL = f"""
    WITH winners AS (
        SELECT subject_id, race, race_category, ethnicity_category
        FROM ({ADMISSION_RACES_SQL}) GROUP BY subject_id, race, race_category, ethnicity_category
        QUALIFY row_number() OVER (
            PARTITION BY subject_id
            ORDER BY count(*) DESC,
                     coalesce(race_category IN ('Other', 'Unknown') AND ethnicity_category IN ('Other', 'Unknown'),
                              false),
                     max(admittime) DESC, race) = 1
    ), deaths AS (SELECT subject_id, min(deathtime) AS died FROM admissions GROUP BY subject_id)
    SELECT CAST(subject_id AS VARCHAR) AS patient_id, race AS race_name, race_category, race AS ethnicity_name,
           ethnicity_category, gender AS sex_name,
           CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex_category,
           CAST(NULL AS TIMESTAMP) AS birth_date, {to_utc("died")} AS death_dttm,
           {_null_columns_sql("language_name", "language_category")}
    FROM (SELECT subject_id FROM patients UNION SELECT subject_id FROM admissions)
    LEFT JOIN patients USING (subject_id) LEFT JOIN winners USING (subject_id) LEFT JOIN deaths USING (subject_id)
"""

HOSPITALIZATION_SQL = f"""
    SELECT CAST(subject_id AS VARCHAR) AS patient_id, {_HOSPITALIZATION_ID}, {_null_columns_sql("hospitalization_joined_id")},
           {to_utc("admittime")} AS admission_dttm, {to_utc("dischtime")} AS discharge_dttm,
           anchor_age + year(admittime) - anchor_year AS age_at_admission,
           admission_type AS admission_type_name, {_null_columns_sql("admission_type_category")},
           discharge_location AS discharge_name,
           CASE WHEN discharge_location IS NULL THEN 'Missing' ELSE category END AS discharge_category,
           {_null_columns_sql("zipcode_nine_digit", "zipcode_five_digit", "census_block_code", "census_block_group_code")},
           {_null_columns_sql("census_tract", "state_code", "county_code")}
    FROM admissions LEFT JOIN patients USING (subject_id)
    LEFT JOIN {sheet("discharge")} ON lookup_key = discharge_location
"""

ADT_WITH_LOCATION_TYPE_SQL = f"""
    SELECT CAST(subject_id AS VARCHAR) AS patient_id, {_HOSPITALIZATION_ID}, {_null_columns_sql("hospital_id")},
           {to_utc("intime")} AS in_dttm, {to_utc("outtime")} AS out_dttm, careunit AS location_name,
           category AS location_category, detail AS location_type
    FROM transfers LEFT JOIN {sheet("care_units")} ON lookup_key = careunit
    WHERE hadm_id IS NOT NULL AND careunit IS DISTINCT FROM 'UNKNOWN'
"""

ADT_SQL = f"SELECT * EXCLUDE (location_type) FROM ({ADT_WITH_LOCATION_TYPE_SQL})"

POSITION_SQL = f"""
    SELECT {_HOSPITALIZATION_ID}, {to_utc("charttime")} AS recorded_dttm, value AS position_name,
           if(value = 'Prone', 'prone', 'not_prone') AS position_category
    FROM {routed_events_sql("chartevents")} WHERE itemid = 224093
"""

CRRT_EVENTS_SQL = f"""
    SELECT {_HOSPITALIZATION_ID}, {to_utc("charttime")} AS recorded_dttm, itemid, label, category AS variable, value,
           valueuom
    FROM {routed_events_sql("chartevents")} JOIN {sheet("dialysis")} USING (itemid) WHERE detail LIKE '%crrt%'
"""


def _first_value_sql(variable: str) -> str:
    return f"first(value ORDER BY itemid, storetime, value) FILTER (category = '{variable}')"


CRRT_THERAPY_SQL = f"""
    SELECT {_HOSPITALIZATION_ID}, {to_utc("charttime")} AS recorded_dttm, {_first_value_sql("method")} AS method,
           {", ".join(f"CAST({_first_value_sql(name)} AS DOUBLE) AS {name}" for name in CRRT_NUMERIC_COLUMNS)}
    FROM {routed_events_sql("chartevents")} JOIN {sheet("dialysis")} USING (itemid)
    WHERE detail LIKE '%crrt%' AND value IS NOT NULL
      AND (category = 'method' OR category IN {CRRT_NUMERIC_COLUMNS} AND {parse_number("value")} IS NOT NULL)
    GROUP BY hadm_id, charttime
"""

MEDICATION_ADMIN_INTERMITTENT_SQL = f"""
    WITH products AS (
        SELECT TRY_CAST(lookup_key AS BIGINT) AS itemid, category AS med_category
        FROM ({MAPPING_LOOKUPS.replace(", 'TO MAP, ELSEWHERE'", "")}) WHERE sheet = 'medications'
    )
    SELECT {_HOSPITALIZATION_ID}, CAST(linkorderid AS VARCHAR) AS med_order_id, {to_utc("starttime")} AS admin_dttm,
           label AS med_name, med_category, category AS med_group, amount AS med_dose, amountuom AS med_dose_unit,
           statusdescription AS mar_action_name
    FROM {routed_events_sql("inputevents")} e JOIN products USING (itemid)
    LEFT JOIN {sheet("med_groups")} ON lookup_key = med_category
    WHERE ordercategoryname = '05-Med Bolus' OR ordercategorydescription = 'Drug Push'
    QUALIFY row_number() OVER (
        PARTITION BY hadm_id, e.itemid, linkorderid, starttime, amount, amountuom
        ORDER BY storetime, statusdescription) = 1
"""

VITALS_SQL = f"""
    WITH signs AS (
        SELECT hadm_id, charttime, source_name AS vital_name, category AS vital_category,
               CASE WHEN itemid = 226531 THEN {round_to_tenths(parse_number("value") + " / 2.205e0")} ELSE {parse_number("value")} END
               AS vital_value, {_null_columns_sql("meas_site_name")}
        FROM {routed_events_sql("chartevents")} JOIN {sheet("vitals")} USING (itemid)
        WHERE category IS DISTINCT FROM 'temp_c'
        QUALIFY row_number() OVER (
            PARTITION BY hadm_id, charttime, category, vital_value ORDER BY storetime, itemid) = 1
    ), thermometers AS (
        SELECT hadm_id, charttime,
               {parse_number("first(value ORDER BY storetime, value) FILTER (itemid = 223762)")} AS celsius,
               {parse_number("first(value ORDER BY storetime, value) FILTER (itemid = 223761)")} AS fahrenheit,
               first(value ORDER BY storetime, value) FILTER (itemid = 224642) AS site
        FROM {routed_events_sql("chartevents")} WHERE itemid IN (223761, 223762, 224642) AND value IS NOT NULL
        GROUP BY hadm_id, charttime
    ), readings AS (
        SELECT * FROM signs
        UNION ALL
        SELECT hadm_id, charttime, 'Temperature Celsius', 'temp_c', celsius, site
        FROM thermometers WHERE celsius IS NOT NULL
        UNION ALL
        SELECT hadm_id, charttime, 'Temperature Fahrenheit', 'temp_c', {round_to_tenths("(fahrenheit - 32) * 5 / 9")}, site
        FROM thermometers WHERE celsius IS NULL AND fahrenheit IS NOT NULL
    )
    SELECT {_HOSPITALIZATION_ID}, {to_utc("charttime")} AS recorded_dttm, * EXCLUDE (hadm_id, charttime) FROM readings
"""

LAB_COMMENT_VALUES_SQL = r"""
    WITH read AS (
        SELECT labevent_id, itemid, regexp_extract(comments, '[0-9]+(\.[0-9]+)?') AS digits,
               CASE WHEN comments IS NULL THEN 'no_comment'
                    WHEN (comments ILIKE '%not done%' OR comments ILIKE '%unable%')
                         AND NOT (comments ILIKE '%ptt%' AND comments ILIKE '%unable%') THEN 'suppressed'
                    WHEN digits = '' THEN 'no_number' ELSE 'parsed' END AS outcome
        FROM labevents WHERE valuenum IS NULL
    )
    SELECT labevent_id, itemid, CASE WHEN outcome = 'parsed' THEN CAST(digits AS DOUBLE) END AS parsed_value, outcome
    FROM read
"""

LABORATORY_RESULTS_SQL = f"""
    WITH recovered AS (
        SELECT e.*, coalesce(valuenum, parsed_value) AS number,
               CASE WHEN e.itemid IN (50808, 51624) THEN 4 WHEN e.itemid IN (51003, 52642) THEN 1000 ELSE 1 END
               AS factor
        FROM labevents e LEFT JOIN ({LAB_COMMENT_VALUES_SQL}) USING (labevent_id)
        WHERE hadm_id IS NOT NULL AND length(CAST(e.itemid AS VARCHAR)) = 5
    )
    SELECT hadm_id, itemid, charttime, storetime,
           CASE WHEN factor > 1 THEN CAST(number * factor AS VARCHAR) WHEN valuenum IS NULL THEN comments ELSE value END
           AS lab_value, number * factor AS lab_value_numeric,
           CASE factor WHEN 4 THEN 'mg/dL' WHEN 1000 THEN 'ng/L' ELSE valueuom END AS reference_unit
    FROM recovered
"""

LABS_SQL = f"""
    WITH results AS (
        SELECT 1 AS branch, * FROM ({LABORATORY_RESULTS_SQL})
        UNION ALL
        SELECT 2, hadm_id, itemid, charttime, storetime, value, valuenum, valueuom
        FROM {routed_events_sql("chartevents")} WHERE length(CAST(itemid AS VARCHAR)) = 6
    )
    SELECT {_HOSPITALIZATION_ID}, CAST(NULL AS TIMESTAMP) AS lab_order_dttm, {to_utc("charttime")} AS lab_collect_dttm,
           {to_utc("storetime")} AS lab_result_dttm, {_null_columns_sql("lab_order_name", "lab_order_category")},
           source_name AS lab_name, category AS lab_category, lab_value, lab_value_numeric, reference_unit,
           {_null_columns_sql("lab_specimen_name", "lab_specimen_category", "lab_loinc_code")}
    FROM results JOIN {sheet("labs")} USING (itemid)
    WHERE lab_result_dttm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hadm_id, lab_collect_dttm, lab_result_dttm, category, lab_value_numeric
        ORDER BY branch, storetime, itemid, lab_value, reference_unit) = 1
"""

PATIENT_ASSESSMENTS_SQL = f"""
    WITH stacked AS (
        ({GCS_SCORES}) UNION ALL BY NAME ({RASS_SCORES}) UNION ALL BY NAME ({BRADEN_SCORES})
        UNION ALL BY NAME ({CAM_ICU_RESULTS}) UNION ALL BY NAME ({BREATHING_TRIAL_RESULTS})
    )
    SELECT {_HOSPITALIZATION_ID}, {to_utc("charttime")} AS recorded_dttm, assessment_name, assessment_category,
           category AS assessment_group, numerical_value, categorical_value, text_value
    FROM stacked LEFT JOIN {sheet("assessment_groups")} ON lookup_key = assessment_category
"""

DEDUPLICATED_RESPIRATORY_EVENTS_SQL = f"""
    WITH entries AS (
        SELECT hadm_id, charttime AS event_time, itemid, storetime, value AS value_text, {parse_number("value")} AS number
        FROM {routed_events_sql("chartevents")} WHERE value <> 'None'
        UNION ALL
        SELECT hadm_id, endtime, itemid, storetime, NULL, value
        FROM {routed_events_sql("procedureevents")} WHERE value IS NOT NULL
    )
    SELECT hadm_id, event_time, e.itemid, v.category AS variable, value_text,
           CASE WHEN v.category = 'fio2_set' AND number >= 20 THEN number / 100 ELSE number END AS value_number
    FROM entries e JOIN {sheet("respiratory")} v USING (itemid)
    LEFT JOIN {sheet("devices")} d ON d.lookup_key = if(e.itemid = 226732, trim(value_text, ' '), NULL)
    WHERE v.category IS DISTINCT FROM 'fio2_set' OR number BETWEEN 20 AND 100 OR (number > 0.2e0 AND number <= 1)
    QUALIFY row_number() OVER (
        PARTITION BY hadm_id, event_time, e.itemid
        ORDER BY nullif(list_position(['IMV', 'NIPPV', 'CPAP', 'High Flow NC', 'Face Mask', 'Trach Collar',
                                       'Nasal Cannula', 'Room Air', 'Other'], d.category), 0),
                 storetime, value_text, value_number) = 1
"""


def _pivot_variables_sql(value_column: str, variables: tuple[str, ...]) -> str:
    order_by = "itemid IN (224421, 224422, 227577), itemid"
    return ", ".join(
        f"first({value_column} ORDER BY {order_by}) FILTER (variable = '{name}') AS {name}"
        for name in variables
    )


RESPIRATORY_SNAPSHOTS_SQL = f"""
    WITH wide AS (
        SELECT hadm_id, event_time, {_pivot_variables_sql("value_text", RESPIRATORY_TEXT_COLUMNS)},
               {_pivot_variables_sql("value_number", ("tracheostomy", *RESPIRATORY_SETTING_COLUMNS))}
        FROM ({DEDUPLICATED_RESPIRATORY_EVENTS_SQL}) GROUP BY hadm_id, event_time
    )
    SELECT hadm_id, event_time, device_name, d.category AS device_category, vent_brand_name, mode_name,
           m.category AS mode_category,
           bool_or(coalesce(trim(device_name, ' ') IN ('Tracheostomy tube', 'Trach mask') OR w.tracheostomy = 1, false))
               OVER (PARTITION BY hadm_id ORDER BY event_time) AS tracheostomy,
           {", ".join(RESPIRATORY_SETTING_COLUMNS)}
    FROM wide w
    LEFT JOIN {sheet("devices")} d ON d.lookup_key = trim(device_name, ' ')
    LEFT JOIN {sheet("modes")} m ON m.lookup_key = mode_name
"""

RESPIRATORY_SUPPORT_SQL = f"""
    SELECT {_HOSPITALIZATION_ID}, {to_utc("event_time")} AS recorded_dttm, * EXCLUDE (hadm_id, event_time)
    FROM ({RESPIRATORY_SNAPSHOTS_SQL})
"""

INFUSION_DOSE_TIMELINE_SQL = f"""
    WITH numbered AS (
        SELECT e.*, row_number() OVER (
            PARTITION BY hadm_id, itemid
            ORDER BY starttime, endtime, storetime, linkorderid, rate, statusdescription, rateuom) AS n
        FROM {routed_events_sql("inputevents")} e JOIN {sheet("medications")} USING (itemid)
        WHERE ordercategoryname IS DISTINCT FROM '05-Med Bolus'
          AND ordercategorydescription IS DISTINCT FROM 'Drug Push'
    ), edges AS (
        SELECT hadm_id, itemid, linkorderid, rateuom, unnest([2 * n, 2 * n + 1]) AS step,
               unnest([starttime, endtime]) AS event_time, unnest(['start', statusdescription]) AS original,
               unnest([rate, NULL]) AS dose
        FROM (SELECT * FROM numbered QUALIFY n = min(n) OVER (PARTITION BY hadm_id, itemid, starttime, rate))
    )
    SELECT hadm_id, itemid, linkorderid, event_time,
           CASE WHEN event_time = lag(event_time) OVER steps THEN concat('continue after ', lag(original) OVER steps)
                ELSE original END AS action, dose, rateuom
    FROM edges WINDOW steps AS (PARTITION BY hadm_id, itemid ORDER BY step)
    QUALIFY dose IS NOT NULL OR count(*) OVER (PARTITION BY hadm_id, itemid, event_time) = 1
"""

MEDICATION_ADMIN_CONTINUOUS_SQL = f"""
    WITH dosed AS (
        SELECT t.*, category AS med_category
        FROM ({INFUSION_DOSE_TIMELINE_SQL}) t JOIN {sheet("medications")} USING (itemid)
        QUALIFY dose IS NOT NULL OR count(*) OVER (PARTITION BY hadm_id, event_time, category) = 1
    ), resolved AS (
        SELECT * FROM dosed WINDOW rivals AS (PARTITION BY hadm_id, event_time, med_category)
        QUALIFY count(*) OVER rivals <> 2 OR max(dose) OVER rivals = 0
             OR (max(dose) OVER rivals - min(dose) OVER rivals) / max(dose) OVER rivals > 0.1e0
             OR row_number() OVER (rivals ORDER BY length(action) DESC, itemid, linkorderid, dose) = 1
    )
    SELECT {_HOSPITALIZATION_ID}, CAST(linkorderid AS VARCHAR) AS med_order_id, {to_utc("event_time")} AS admin_dttm,
           label AS med_name, med_category, g.category AS med_group, {_null_columns_sql("med_route_name", "med_route_category")},
           CASE WHEN action IN ('Stopped', 'FinishedRunning', 'Paused') THEN coalesce(dose, 0) ELSE dose END
           AS med_dose, rateuom AS med_dose_unit, action AS mar_action_name, {_null_columns_sql("mar_action_category")}
    FROM resolved JOIN d_items USING (itemid) LEFT JOIN {sheet("med_groups")} g ON lookup_key = med_category
"""
