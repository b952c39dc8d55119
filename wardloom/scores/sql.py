"""DuckDB SQL queries for the bedside scores."""

from wardloom.functions.sql import parse_number
from wardloom.sources.sql import routed_events_sql

GCS_SCORES = """
    WITH exams AS (
        SELECT subject_id, stay_id, charttime,
               max(valuenum) FILTER (itemid = 223901) AS motor,
               max(CASE WHEN value = 'No Response-ETT' THEN 0 ELSE valuenum END) FILTER (itemid = 223900) AS verbal,
               max(valuenum) FILTER (itemid = 220739) AS eyes,
               row_number() OVER (PARTITION BY stay_id ORDER BY charttime, subject_id) AS n
        FROM chartevents WHERE itemid IN (223901, 223900, 220739)
        GROUP BY subject_id, stay_id, charttime
    )
    SELECT c.subject_id, s.hadm_id, c.stay_id, c.charttime,
           unnest(['gcs', 'gcs_motor', 'gcs_verbal', 'gcs_eyes']) AS assessment_name,
           unnest(['gcs_total', 'gcs_motor', 'gcs_verbal', 'gcs_eye']) AS assessment_category,
           unnest([
               CASE WHEN c.verbal = 0 OR (c.verbal IS NULL AND p.verbal = 0) THEN 15
                    WHEN p.verbal = 0 THEN coalesce(c.motor, 6) + coalesce(c.verbal, 5) + coalesce(c.eyes, 4)
                    ELSE coalesce(c.motor, p.motor, 6) + coalesce(c.verbal, p.verbal, 5) + coalesce(c.eyes, p.eyes, 4)
               END,
               coalesce(c.motor, p.motor), coalesce(c.verbal, p.verbal), coalesce(c.eyes, p.eyes)
           ]) AS numerical_value
    FROM exams c
    JOIN icustays s USING (stay_id)
    LEFT JOIN exams p ON p.stay_id = c.stay_id AND p.n = c.n - 1 AND c.charttime < p.charttime + INTERVAL 6 HOUR
"""

RASS_SCORES = f"""
    SELECT hadm_id, charttime, 'Richmond-RAS Scale' AS assessment_name, 'RASS' AS assessment_category,
           {parse_number("left(value, 3)")} AS numerical_value, value AS text_value
    FROM {routed_events_sql("chartevents")} WHERE itemid = 228096
    QUALIFY row_number() OVER (PARTITION BY hadm_id, charttime, numerical_value ORDER BY storetime, value) = 1
"""

BRADEN_SCORES = f"""
    WITH scales(label, assessment_category, answers) AS (VALUES
        ('Braden Activity', 'braden_activity', ['Bedfast', 'Chairfast', 'Walks Occasionally', 'Walks Frequently']),
        ('Braden Friction/Shear', 'braden_friction', ['Problem', 'Potential Problem', 'No Apparent Problem']),
        ('Braden Mobility', 'braden_mobility',
         ['Completely Immobile', 'Very Limited', 'Slight Limitations', 'No Limitations']),
        ('Braden Moisture', 'braden_moisture', ['Consistently Moist', 'Moist', 'Occasionally Moist', 'Rarely Moist']),
        ('Braden Nutrition', 'braden_nutrition', ['Very Poor', 'Probably Inadequate', 'Adequate', 'Excellent']),
        ('Braden Sensory Perception', 'braden_sensory',
         ['Completely Limited', 'Very Limited', 'Slight Impairment', 'No Impairment'])
    ), scored AS (
        SELECT hadm_id, charttime, label AS assessment_name, assessment_category,
               CAST(nullif(list_position(answers, value), 0) AS DOUBLE) AS numerical_value, value AS categorical_value
        FROM {routed_events_sql("chartevents")} JOIN scales USING (label)
        WHERE itemid BETWEEN 224054 AND 224059 AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hadm_id, charttime, label ORDER BY storetime, value) = 1
    )
    SELECT * FROM scored
    UNION ALL
    SELECT hadm_id, charttime, 'COMPUTED FROM SUB-SCORES', 'braden_total', sum(numerical_value), NULL
    FROM scored GROUP BY hadm_id, charttime HAVING count(numerical_value) = 6
"""

IS_CAM_ITEM = """
    (itemid BETWEEN 228300 AND 228303 OR itemid BETWEEN 228334 AND 228337 OR itemid BETWEEN 229324 AND 229326)
"""

CAM_ICU_RESULTS = f"""
    WITH answers AS (
        SELECT hadm_id, charttime, CASE WHEN itemid = 228300 THEN 'CAM-ICU MS Change' ELSE label END AS question, value
        FROM {routed_events_sql("chartevents")} WHERE {IS_CAM_ITEM} AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hadm_id, charttime, question ORDER BY storetime, value) = 1
    ), panels AS (
        SELECT hadm_id, charttime,
               max(value) FILTER (question = 'CAM-ICU MS Change') AS mental,
               max(value) FILTER (question = 'CAM-ICU Inattention') AS attention,
               max(value) FILTER (question = 'CAM-ICU Disorganized thinking') AS thinking,
               coalesce(max(value) FILTER (question = 'CAM-ICU Altered LOC'),
                        max(value) FILTER (question = 'CAM-ICU RASS LOC')) AS awareness
        FROM answers GROUP BY hadm_id, charttime
    )
    SELECT hadm_id, charttime, question AS assessment_name,
           CASE question WHEN 'CAM-ICU MS Change' THEN 'cam_mental' WHEN 'CAM-ICU Inattention' THEN 'cam_inattention'
                WHEN 'CAM-ICU Disorganized thinking' THEN 'cam_thinking'
                WHEN 'CAM-ICU Altered LOC' THEN 'cam_loc' WHEN 'CAM-ICU RASS LOC' THEN 'cam_loc'
           END AS assessment_category,
           value AS categorical_value
    FROM answers
    UNION ALL
    SELECT hadm_id, charttime, 'COMPUTED FROM SUB-SCORES', 'cam_total',
           CASE WHEN contains(mental, 'Yes') AND contains(attention, 'Yes')
                     AND (contains(thinking, 'Yes') OR contains(awareness, 'Yes')) THEN 'Positive'
                WHEN contains(mental, 'No') OR contains(attention, 'No')
                     OR (contains(thinking, 'No') AND contains(awareness, 'No')) THEN 'Negative' END AS result
    FROM panels WHERE result IS NOT NULL
"""

BREATHING_TRIAL_RESULTS = f"""
    SELECT hadm_id, charttime, label AS assessment_name, 'sbt_delivery_pass_fail' AS assessment_category,
           CASE value WHEN 'Yes' THEN 'Pass' WHEN 'No' THEN 'Fail' END AS categorical_value, NULL AS text_value
    FROM {routed_events_sql("chartevents")} WHERE itemid = 224717
    UNION ALL
    SELECT hadm_id, charttime, label, 'sbt_fail_reason', NULL, value
    FROM {routed_events_sql("chartevents")} WHERE itemid IN (224833, 224716)
"""

CPOT_SCORES = f"""
    WITH parts AS (
        SELECT *, CASE WHEN contains(abbreviation, 'Facial') THEN 'cpot_facial'
                       WHEN contains(abbreviation, 'Body') THEN 'cpot_body'
                       WHEN contains(abbreviation, 'Muscle') THEN 'cpot_muscle'
                       WHEN contains(abbreviation, 'Vocal') THEN 'cpot_vocalization' END AS part
        FROM {routed_events_sql("chartevents")} WHERE itemid IN (229698, 229696, 229691, 229695)
    ), words(part, word, score) AS (VALUES
        ('cpot_facial', 'Relaxed', 0), ('cpot_facial', 'Tense', 1), ('cpot_facial', 'Grimacing', 2),
        ('cpot_body', 'Absence', 0), ('cpot_body', 'Protection', 1), ('cpot_body', 'Restless', 2),
        ('cpot_muscle', 'Relaxed', 0), ('cpot_muscle', 'Tense', 1), ('cpot_muscle', 'Very', 2),
        ('cpot_vocalization', 'normal', 1), ('cpot_vocalization', 'moaning', 2), ('cpot_vocalization', 'sobbing', 3)
    ), scored AS (
        SELECT *, (SELECT CAST(min(score) AS DOUBLE) FROM words w WHERE w.part = p.part AND contains(p.value, w.word))
                  AS numerical_value
        FROM parts p WHERE part IS NOT NULL
    )
    SELECT hadm_id, charttime, abbreviation AS assessment_name, part AS assessment_category, numerical_value,
           value AS categorical_value
    FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY hadm_id, charttime, part, numerical_value ORDER BY storetime, itemid, value) = 1
"""
