"""DuckDB SQL for the full-run and study cohort reports."""

from wardloom.tables import sql as tables

BUILT_TABLES = (
    ("patient", tables.PATIENT_SQL, 11, "patient_id"),
    ("hospitalization", tables.HOSPITALIZATION_SQL, 17, "hospitalization_id"),
    ("adt", tables.ADT_SQL, 7, "hospitalization_id"),
    ("vitals", tables.VITALS_SQL, 6, "hospitalization_id"),
    ("labs", tables.LABS_SQL, 14, "hospitalization_id"),
    ("patient_assessments", tables.PATIENT_ASSESSMENTS_SQL, 8, "hospitalization_id"),
    ("respiratory_support", tables.RESPIRATORY_SUPPORT_SQL, 25, "hospitalization_id"),
    (
        "medication_admin_continuous",
        tables.MEDICATION_ADMIN_CONTINUOUS_SQL,
        12,
        "hospitalization_id",
    ),
    ("position", tables.POSITION_SQL, 4, "hospitalization_id"),
)

FULL_RUN_REPORT = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, 'built' AS status, count(*) AS row_count, {column_count} AS column_count,
               count(DISTINCT {id_column}) AS id_count
        FROM ({query})"""
    for name, query, column_count, id_column in BUILT_TABLES
)

_CRITERIA = ("all", "adult", "icu", "ventilated", "first")

STUDY_COHORT_REPORT = f"""
    WITH screened AS (
        SELECT *, CASE
            WHEN (age_at_admission >= 18) IS NOT TRUE THEN 1
            WHEN hospitalization_id NOT IN (
                SELECT hospitalization_id FROM ({tables.ADT_SQL}) WHERE location_category = 'icu') THEN 2
            WHEN hospitalization_id NOT IN (
                SELECT hospitalization_id FROM ({tables.RESPIRATORY_SUPPORT_SQL}) WHERE device_category = 'IMV') THEN 3
            ELSE 4 END AS passed
        FROM ({tables.HOSPITALIZATION_SQL})
    ), judged AS MATERIALIZED (
        SELECT hospitalization_id, patient_id, if(passed = 4 AND row_number() OVER (
            PARTITION BY patient_id, passed ORDER BY admission_dttm, CAST(hospitalization_id AS BIGINT)) = 1, 5, passed)
            AS passed
        FROM screened
    )
""" + " UNION ALL ".join(
    [
        f"""SELECT 'criterion' AS kind, '{name}' AS name, count(*) FILTER (passed > {step}) AS row_count,
                   count(DISTINCT patient_id) FILTER (passed > {step}) AS id_count,
                   count(*) FILTER (passed = {step}) AS excluded_count
            FROM judged"""
        for step, name in enumerate(_CRITERIA)
    ]
    + [
        f"""SELECT 'table', '{name}', count(chosen), count(DISTINCT chosen), count(*) - count(chosen)
            FROM ({query})
            LEFT JOIN (SELECT {id_column} AS chosen FROM judged WHERE passed = 5) ON chosen = {id_column}"""
        for name, query, _, id_column in BUILT_TABLES
    ]
)
