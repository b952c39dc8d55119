"""DuckDB SQL implementations of the data quality reports."""

from wardloom.functions.sql import (
    clock_case,
    hours_between,
    parse_number,
    round_to_tenths,
    to_utc,
)
from wardloom.quality.times import UTC_CONVERTED_COLUMNS
from wardloom.scores.sql import BREATHING_TRIAL_RESULTS, IS_CAM_ITEM
from wardloom.sources.sql import MAPPING_LOOKUPS, routed_events_sql, sheet
from wardloom.tables import sql as tables
from wardloom.tables.schemas import (
    RESPIRATORY_SETTING_COLUMNS,
    RESPIRATORY_TEXT_COLUMNS,
)

_SETTINGS = ", ".join(RESPIRATORY_SETTING_COLUMNS)
_ALL_SETTINGS_NULL = f"coalesce({_SETTINGS}) IS NULL"


def _not_null_rules(*columns: str) -> list[tuple[str, str, str]]:
    return [(column, "not_null", f"{column} IS NULL") for column in columns]


def _validation_report_sql(
    query: str, row_rules: list[tuple[str, str, str]], **expected_sets: list[str]
) -> str:
    """Build the SQL for a validation report. Each row rule is a (column, rule name, failure condition) tuple."""
    checks = [
        (column, rule, f"count(*) FILTER ({failure_condition})")
        for column, rule, failure_condition in row_rules
    ]
    for column, values in expected_sets.items():
        matched_count = (
            f"count(DISTINCT {column}) FILTER (list_contains({values}, {column}))"
        )
        checks.append(
            (
                column,
                "set_equals",
                f"count(DISTINCT {column}) + {len(values)} - 2 * {matched_count}",
            )
        )
    results = " UNION ALL ".join(
        f"SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked, {failures} AS failures FROM t"
        for column, rule, failures in checks
    )
    return f"WITH t AS MATERIALIZED ({query}) SELECT *, failures = 0 AS passed FROM ({results})"


_LAB_RULES = [
    *_not_null_rules(
        "hospitalization_id",
        "lab_collect_dttm",
        "lab_result_dttm",
        "lab_name",
        "lab_category",
    ),
    *[
        (f"lab_{name}", "all_null", f"lab_{name} IS NOT NULL")
        for name in (
            "order_dttm",
            "order_name",
            "order_category",
            "specimen_name",
            "specimen_category",
            "loinc_code",
        )
    ],
    (
        "lab_category",
        "in_set",
        f"lab_category NOT IN (SELECT lookup_key FROM {sheet('lab_categories')})",
    ),
]

LABS_VALIDATION = _validation_report_sql(tables.LABS_SQL, _LAB_RULES)

LAB_FAILURE_CASES = f"WITH t AS MATERIALIZED ({tables.LABS_SQL}) " + " UNION ALL ".join(
    f"""SELECT hospitalization_id, lab_collect_dttm, lab_result_dttm, lab_category, lab_value_numeric, lab_name,
               '{column}' AS column_name, '{rule}' AS rule, CAST({column} AS VARCHAR) AS failure_case
        FROM t WHERE {failure_condition}"""
    for column, rule, failure_condition in _LAB_RULES
)

RESPIRATORY_SUPPORT_VALIDATION = _validation_report_sql(
    tables.RESPIRATORY_SUPPORT_SQL,
    [
        *_not_null_rules("hospitalization_id", "recorded_dttm", "tracheostomy"),
        ("fio2_set", "in_range", "fio2_set < 0.2e0 OR fio2_set > 1"),
        (
            "device_category",
            "in_set",
            """device_category NOT IN
               ('IMV', 'NIPPV', 'CPAP', 'High Flow NC', 'Face Mask', 'Trach Collar', 'Nasal Cannula', 'Other')""",
        ),
        (
            "*",
            "has_payload",
            f"coalesce(device_name, mode_name, vent_brand_name) IS NULL AND {_ALL_SETTINGS_NULL}",
        ),
    ],
    mode_category=[
        "Assist Control-Volume Control",
        "Pressure Control",
        "Pressure-Regulated Volume Control",
        "SIMV",
        "Pressure Support/CPAP",
        "Volume Support",
        "Other",
        "Blow by",
    ],
)

_ASSESSMENT_COLUMNS_REPORT = _validation_report_sql(
    tables.PATIENT_ASSESSMENTS_SQL,
    _not_null_rules(
        "hospitalization_id",
        "recorded_dttm",
        "assessment_name",
        "assessment_category",
        "assessment_group",
    ),
)
_BREATHING_TRIAL_SETS_REPORT = _validation_report_sql(
    BREATHING_TRIAL_RESULTS,
    [],
    assessment_category=["sbt_delivery_pass_fail", "sbt_fail_reason"],
    categorical_value=["Pass", "Fail"],
)
PATIENT_ASSESSMENTS_VALIDATION = (
    f"({_ASSESSMENT_COLUMNS_REPORT}) UNION ALL ({_BREATHING_TRIAL_SETS_REPORT})"
)

_CORE_REPORTS = {
    "patient": _validation_report_sql(
        tables.PATIENT_SQL,
        [
            *_not_null_rules("patient_id"),
            ("sex_category", "in_set", "sex_category NOT IN ('Male', 'Female')"),
        ],
    ),
    "hospitalization": _validation_report_sql(
        tables.HOSPITALIZATION_SQL,
        [
            *_not_null_rules(
                "patient_id",
                "hospitalization_id",
                "admission_dttm",
                "age_at_admission",
                "discharge_category",
            ),
            ("age_at_admission", "in_range", "age_at_admission NOT BETWEEN 0 AND 120"),
            ("*", "in_order", "discharge_dttm < admission_dttm"),
        ],
    ),
    "adt": _validation_report_sql(
        tables.ADT_SQL,
        [
            *_not_null_rules("patient_id", "hospitalization_id", "in_dttm"),
            ("*", "in_order", "out_dttm < in_dttm"),
        ],
    ),
    "vitals": _validation_report_sql(
        tables.VITALS_SQL,
        _not_null_rules(
            "hospitalization_id", "recorded_dttm", "vital_category", "vital_value"
        ),
    ),
    "medication_admin_continuous": _validation_report_sql(
        tables.MEDICATION_ADMIN_CONTINUOUS_SQL,
        [
            *_not_null_rules(
                "hospitalization_id",
                "admin_dttm",
                "med_category",
                "med_group",
                "med_dose",
            ),
            ("med_dose", "in_range", "med_dose < 0"),
        ],
    ),
    "position": _validation_report_sql(
        tables.POSITION_SQL,
        [
            *_not_null_rules(
                "hospitalization_id", "recorded_dttm", "position_category"
            ),
            (
                "position_category",
                "in_set",
                "position_category NOT IN ('prone', 'not_prone')",
            ),
        ],
    ),
}
CORE_TABLES_VALIDATION = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM ({report})"
    for name, report in _CORE_REPORTS.items()
)

DUPLICATE_CHART_EVENTS = """
    SELECT hadm_id, charttime, itemid, stay_id, storetime, value, count(*) OVER same AS group_size,
           count(DISTINCT [value]) OVER same > 1 AS conflicting
    FROM chartevents WINDOW same AS (PARTITION BY hadm_id, charttime, itemid) QUALIFY group_size > 1
"""

LAB_RESULT_CONFLICTS = f"""
    SELECT hospitalization_id, lab_collect_dttm, lab_result_dttm, lab_category, count(*) AS result_count,
           min(lab_value_numeric) AS min_value, max(lab_value_numeric) AS max_value,
           CASE WHEN count(DISTINCT [lab_name]) = count(*) THEN 'merged_tests' ELSE 'same_test' END AS cause
    FROM ({tables.LABS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

RESOLVED_MEDICATION_CONFLICTS = f"""
    WITH firsts AS (
        SELECT hospitalization_id, admin_dttm, med_category, med_order_id, med_name, med_dose, med_dose_unit,
               mar_action_name, count(*) OVER rivals AS group_size, lead(mar_action_name) OVER ranked AS next_action
        FROM ({tables.MEDICATION_ADMIN_CONTINUOUS_SQL})
        WINDOW rivals AS (PARTITION BY hospitalization_id, admin_dttm, med_category),
               ranked AS (rivals ORDER BY med_order_id, med_name, med_dose, mar_action_name, med_dose_unit)
        QUALIFY row_number() OVER ranked = 1
    )
    SELECT 'keep_first' AS policy, * FROM firsts UNION ALL SELECT 'drop_all', * FROM firsts WHERE group_size = 1
"""

ASSESSMENT_PIVOT_COLLISIONS = f"""
    SELECT question AS label, count(*) AS cells, count(*) FILTER (n > 1) AS colliding_cells,
           count(*) FILTER (variants > 1) AS conflicting_cells, max(n) AS largest_cell
    FROM (
        SELECT hadm_id, charttime, if(itemid = 228300, 'CAM-ICU MS Change', label) AS question, count(*) AS n,
               count(DISTINCT value) AS variants
        FROM {routed_events_sql("chartevents")} WHERE itemid BETWEEN 224054 AND 224059 OR {IS_CAM_ITEM} GROUP BY ALL
    ) GROUP BY question
"""

OVERLAPPING_ICU_STAYS = f"""
    WITH charted AS (SELECT DISTINCT stay_id, charttime, itemid FROM chartevents)
    SELECT a.hadm_id, a.stay_id AS first_stay_id, b.stay_id AS second_stay_id,
           {hours_between("greatest(a.intime, b.intime)", "least(a.outtime, b.outtime)")} AS overlap_hours,
           (SELECT count(*) FROM charted x JOIN charted y USING (charttime, itemid)
            WHERE x.stay_id = a.stay_id AND y.stay_id = b.stay_id) AS shared_keys
    FROM icustays a JOIN icustays b ON a.hadm_id = b.hadm_id AND a.stay_id < b.stay_id
    WHERE a.intime < a.outtime AND b.intime < b.outtime AND a.intime < b.outtime AND b.intime < a.outtime
"""

UNMAPPED_SOURCE_VALUES = f"""
    WITH texts AS (
        SELECT 'care_units' AS sheet, careunit AS source_value FROM transfers
        UNION ALL SELECT 'discharge', discharge_location FROM admissions
        UNION ALL SELECT 'race', race FROM admissions
        UNION ALL SELECT 'devices', trim(value, ' ') FROM chartevents WHERE itemid = 226732 AND value <> 'None'
        UNION ALL SELECT 'modes', value FROM chartevents WHERE itemid IN (223849, 229314, 227577) AND value <> 'None'
    )
    SELECT sheet, source_value, count(*) AS row_count FROM texts t
    WHERE source_value IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ({MAPPING_LOOKUPS}) m WHERE m.sheet = t.sheet AND lookup_key = source_value)
    GROUP BY ALL
"""

NAME_CATEGORY_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, {field}_name AS source_name, {field}_category AS category, count(*) AS row_count,
               count(*) / sum(count(*)) OVER () AS share
        FROM ({query}) GROUP BY {field}_name, {field}_category"""
    for field, query in {
        "race": tables.PATIENT_SQL,
        "discharge": tables.HOSPITALIZATION_SQL,
        "location": tables.ADT_SQL,
        "position": tables.POSITION_SQL,
        "device": tables.RESPIRATORY_SUPPORT_SQL,
        "mode": tables.RESPIRATORY_SUPPORT_SQL,
    }.items()
)

LAB_UNIT_AUDIT = f"""
    WITH units AS (
        SELECT itemid, valueuom, count(*) / sum(count(*)) OVER item AS share, count(*) OVER item AS unit_count
        FROM labevents WHERE valueuom <> '' GROUP BY itemid, valueuom WINDOW item AS (PARTITION BY itemid)
        QUALIFY row_number() OVER (item ORDER BY count(*) DESC, valueuom) = 1
    )
    SELECT itemid, category AS lab_category, detail AS target_unit,
           decision = 'TO MAP, CONVERT UOM' AS marked_for_conversion, coalesce(unit_count, 0) AS unit_count,
           valueuom AS dominant_unit, share AS dominant_share, valueuom <> detail AS differs
    FROM {sheet("labs")} LEFT JOIN units USING (itemid) WHERE length(lookup_key) = 5
"""

SOURCE_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_rows,
               count(*) FILTER ({column} NOT IN (SELECT {column} FROM {parent})) AS orphan_rows,
               count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent})) AS orphan_ids
        FROM {child}"""
    for column, parent, children in (
        ("subject_id", "patients", "admissions"),
        (
            "hadm_id",
            "admissions",
            "transfers icustays chartevents labevents procedureevents inputevents",
        ),
        ("stay_id", "icustays", "chartevents procedureevents inputevents"),
        ("itemid", "d_items", "chartevents labevents procedureevents inputevents"),
    )
    for child in children.split()
)

LAB_MISSING_VALUE_RATES = f"""
    SELECT itemid, label, count(*) AS row_count, (count(*) - count(valuenum)) / count(*) AS null_number_rate,
           (count(*) - count(value)) / count(*) AS null_text_rate,
           count(*) FILTER (value = '___') / count(*) AS masked_rate,
           (count(*) - count({parse_number("value")})) / count(*) AS non_numeric_rate,
           (count(*) - count(storetime)) / count(*) AS null_result_time_rate
    FROM labevents LEFT JOIN d_items USING (itemid) GROUP BY itemid, label
"""

RESPIRATORY_NULL_RATES = f"WITH t AS MATERIALIZED ({tables.RESPIRATORY_SUPPORT_SQL}) " + " UNION ALL ".join(
    f"""SELECT device_category, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({is_null}) AS null_count, null_count / row_count AS null_rate
        FROM t GROUP BY device_category"""
    for name, is_null in [
        *[
            (name, f"{name} IS NULL")
            for name in (*RESPIRATORY_TEXT_COLUMNS, *RESPIRATORY_SETTING_COLUMNS)
        ],
        ("all_settings", _ALL_SETTINGS_NULL),
    ]
)

UNREADABLE_CHART_NUMBERS = f"""
    SELECT sheet, category, itemid, value, count(*) AS row_count
    FROM {routed_events_sql("chartevents")} JOIN ({MAPPING_LOOKUPS}) ON lookup_key = CAST(itemid AS VARCHAR)
    WHERE (sheet = 'vitals' OR sheet = 'respiratory' AND category IN {RESPIRATORY_SETTING_COLUMNS}) AND itemid <> 224642
      AND value IS NOT NULL AND {parse_number("value")} IS NULL
    GROUP BY ALL
"""

CLOCK_CHANGE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {clock_case(column)} AS clock_case,
               count(*) AS value_count
        FROM {table} WHERE {column} IS NOT NULL GROUP BY clock_case"""
    for table, columns in UTC_CONVERTED_COLUMNS.items()
    for column in columns
)

ADMISSIONS_AFTER_DEATH = """
    SELECT hadm_id, subject_id, admittime, deathtime, min(deathtime) OVER (PARTITION BY subject_id) AS first_death,
           CASE WHEN deathtime > first_death THEN 'second_death'
                WHEN admittime > first_death THEN 'admitted_after_death' END AS conflict
    FROM admissions QUALIFY conflict IS NOT NULL
"""

TOP_UNPARSED_LAB_COMMENTS = f"""
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, comments) AS INTEGER) AS place, comments,
           count(*) AS row_count, count(DISTINCT e.itemid) AS item_count
    FROM labevents e JOIN ({tables.LAB_COMMENT_VALUES_SQL}) USING (labevent_id)
    WHERE outcome IN ('suppressed', 'no_number') GROUP BY comments QUALIFY place <= 40
"""

RACE_VARIATION_SUMMARY = f"""
    SELECT count(*) AS patient_count, count(*) FILTER (races > 1) AS multi_race_patients,
           count(*) FILTER (ethnicities > 1) AS multi_ethnicity_patients,
           multi_race_patients / nullif(patient_count, 0) AS multi_race_share,
           multi_ethnicity_patients / nullif(patient_count, 0) AS multi_ethnicity_share
    FROM (SELECT count(DISTINCT race_category) AS races, count(DISTINCT ethnicity_category) AS ethnicities
          FROM ({tables.ADMISSION_RACES_SQL}) GROUP BY subject_id)
"""

MULTI_RACE_ADMISSIONS = f"""
    SELECT hadm_id, subject_id, admittime, race, race_category,
           count(DISTINCT race_category) OVER (PARTITION BY subject_id) AS category_count
    FROM ({tables.ADMISSION_RACES_SQL}) QUALIFY category_count > 1
"""

INFORMATIVE_RACE_VALUES = f"""
    SELECT subject_id, race_category, count(*) AS admission_count
    FROM ({tables.ADMISSION_RACES_SQL}) GROUP BY subject_id, race_category
    QUALIFY count(*) OVER (PARTITION BY subject_id) = 1 OR coalesce(race_category NOT IN ('Other', 'Unknown'), true)
"""

TRIMMED_RESPIRATORY_SETTINGS = f"""
    WITH settings AS (
        SELECT hospitalization_id, recorded_dttm, variable, value
        FROM (UNPIVOT ({tables.RESPIRATORY_SUPPORT_SQL}) ON {_SETTINGS} INTO NAME variable VALUE value)
    ), bounds AS (
        SELECT variable, quantile_cont(value, 0.005) AS lower_bound, quantile_cont(value, 0.995) AS upper_bound
        FROM settings GROUP BY variable
    )
    SELECT * FROM settings JOIN bounds USING (variable) WHERE value BETWEEN lower_bound AND upper_bound
"""

_CLIPPING_PASSES = ", ".join(f"""pass_{n} AS MATERIALIZED (
        SELECT * FROM pass_{n - 1} WINDOW item AS (PARTITION BY itemid)
        QUALIFY min(x) OVER item = max(x) OVER item OR abs(x - avg(x) OVER item) <= 4.000001 * stddev_pop(x) OVER item
    )""" for n in range(1, 11))
_SIZES_BY_PASS = " UNION ".join(
    f"SELECT itemid, count(*) AS n FROM pass_{n} GROUP BY itemid" for n in range(11)
)

PLAUSIBILITY_LIMITS = f"""
    WITH pass_0 AS (SELECT itemid, valuenum AS x FROM chartevents WHERE valuenum IS NOT NULL), {_CLIPPING_PASSES}
    SELECT * FROM (
        SELECT itemid, max(n) AS value_count, min(n) AS kept_count, CAST(count(*) - 1 AS INTEGER) AS rounds
        FROM ({_SIZES_BY_PASS}) GROUP BY itemid
    ) JOIN (
        SELECT itemid, min(x) AS low, max(x) AS high, avg(x) AS mean_value, stddev_pop(x) AS std_value
        FROM pass_10 GROUP BY itemid
    ) USING (itemid)
"""

SOURCE_ROW_OUTCOMES = f"""
    WITH events AS (
        SELECT 'chartevents' AS source_table, itemid, hadm_id, charttime AS time, storetime, value,
               {parse_number("value")} AS number, valuenum AS result
        FROM chartevents
        UNION ALL BY NAME
        SELECT 'labevents' AS source_table, e.itemid, hadm_id, charttime AS time, storetime,
               coalesce(valuenum, parsed_value)
               * CASE WHEN e.itemid IN (50808, 51624) THEN 4 WHEN e.itemid IN (51003, 52642) THEN 1000 ELSE 1 END
               AS result
        FROM labevents e LEFT JOIN ({tables.LAB_COMMENT_VALUES_SQL}) USING (labevent_id)
        UNION ALL BY NAME
        SELECT 'procedureevents' AS source_table, itemid, hadm_id, endtime AS time, CAST(value AS VARCHAR) AS value,
               procedureevents.value AS number
        FROM procedureevents
        UNION ALL BY NAME
        SELECT 'inputevents' AS source_table, itemid, hadm_id, starttime AS time, rate,
               ordercategoryname = '05-Med Bolus' OR ordercategorydescription = 'Drug Push' AS is_bolus
        FROM inputevents
    ), screened AS MATERIALIZED (
        SELECT e.*, sheet, m.category, row_number() OVER () AS event, CASE
            WHEN CASE sheet || ' ' || source_table
                WHEN 'labs labevents' THEN length(lookup_key) = 5
                WHEN 'labs chartevents' THEN length(lookup_key) = 6 AND linksto = source_table
                WHEN 'vitals chartevents' THEN linksto = source_table
                    AND (m.category IS DISTINCT FROM 'temp_c' OR e.itemid IN (223761, 223762, 224642))
                WHEN 'respiratory chartevents' THEN linksto = source_table
                WHEN 'respiratory procedureevents' THEN linksto = source_table
                WHEN 'medications inputevents' THEN linksto = source_table END IS NOT TRUE THEN 'unrouted'
            WHEN hadm_id IS NULL THEN 'outpatient'
            WHEN sheet = 'labs' AND {to_utc("storetime")} IS NULL THEN 'no_result_time'
            WHEN is_bolus THEN 'bolus'
            WHEN sheet = 'respiratory' AND (value <> 'None' AND (m.category IS DISTINCT FROM 'fio2_set'
                OR number BETWEEN 20 AND 100 OR number > 0.2e0 AND number <= 1)) IS NOT TRUE THEN 'bad_value'
        END AS fault
        FROM events e JOIN ({MAPPING_LOOKUPS}) m ON lookup_key = CAST(e.itemid AS VARCHAR)
        LEFT JOIN d_items USING (itemid)
        WHERE sheet IN ('vitals', 'labs', 'respiratory', 'medications')
    ), sound AS (SELECT * FROM screened WHERE fault IS NULL), thermometers AS (
        SELECT * FROM sound WHERE sheet = 'vitals' AND itemid IN (223761, 223762, 224642) AND value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hadm_id, time, itemid ORDER BY storetime, value, event) = 1
    ), winners AS (
        SELECT event FROM thermometers WINDOW moment AS (PARTITION BY hadm_id, time)
        QUALIFY if(itemid = 224642, 0, itemid) IN (
            max(itemid) FILTER (itemid <> 224642 AND number IS NOT NULL) OVER moment,
            max(0) FILTER (itemid <> 224642 AND number IS NOT NULL) OVER moment)
        UNION
        SELECT first(event ORDER BY storetime, itemid, value, event) FROM sound
        WHERE sheet = 'vitals' AND category IS DISTINCT FROM 'temp_c'
        GROUP BY hadm_id, time, category, if(itemid = 226531, {round_to_tenths("number / 2.205e0")}, number)
        UNION
        SELECT first(event ORDER BY source_table DESC, storetime, itemid) FROM sound WHERE sheet = 'labs'
        GROUP BY hadm_id, {to_utc("time")}, {to_utc("storetime")}, category, result
        UNION
        SELECT min(event) FROM sound WHERE sheet IN ('respiratory', 'medications')
        GROUP BY sheet, hadm_id, time, itemid, rate
    )
    SELECT sheet, source_table, itemid, coalesce(fault, if(event IN (FROM winners), 'kept', 'unused')) AS outcome,
           count(*) AS row_count
    FROM screened GROUP BY ALL
"""
