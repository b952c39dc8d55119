"""DuckDB SQL equivalents of the extract jobs."""

from wardloom.functions.sql import clock_case, to_utc

MAPPING_LOOKUPS = """
    SELECT sheet, lookup_key, line_no, source_name, nullif(category, 'NO MAPPING') AS category, detail, decision
    FROM (SELECT *, CASE WHEN sheet IN ('vitals', 'labs', 'medications', 'respiratory', 'dialysis')
                         THEN CAST(itemid AS VARCHAR) ELSE source_name END AS lookup_key
          FROM mapping_rows)
    WHERE lookup_key IS NOT NULL
      AND (sheet <> 'labs' OR decision IN ('TO MAP, AS IS', 'TO MAP, CONVERT UOM', 'UNSURE'))
      AND (sheet = 'labs' OR coalesce(decision, '') NOT IN
           ('NO MAPPING', 'UNSURE', 'MAPPED ELSEWHERE', 'ALREADY MAPPED', 'NOT AVAILABLE', 'TO MAP, ELSEWHERE'))
      AND (sheet = 'medications' OR decision IS DISTINCT FROM 'SPECIAL CASE')
      AND (sheet <> 'devices' OR itemid IS DISTINCT FROM 223848)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY sheet, lookup_key)
"""


def sheet(name: str) -> str:
    """Build a subquery for a sheet's effective mappings, with the lookup key also exposed as ``itemid``."""
    return f"(SELECT *, TRY_CAST(lookup_key AS BIGINT) AS itemid FROM ({MAPPING_LOOKUPS}) WHERE sheet = '{name}')"


def routed_events_sql(table: str) -> str:
    """Build a subquery for the events in ``table`` whose item the dictionary links to that table."""
    return f"(SELECT e.*, label, abbreviation FROM {table} e JOIN d_items USING (itemid) WHERE linksto = '{table}')"


LOCAL_TIME_TO_UTC = f"""
    SELECT labevent_id, {to_utc("charttime")} AS collect_dttm, {to_utc("storetime")} AS result_dttm,
           {clock_case("charttime")} AS collect_case
    FROM labevents
"""

EXTRACT_ITEM_EVENTS = f"""
    SELECT 'chartevents' AS source_table, itemid, label, hadm_id, stay_id, charttime AS event_time,
           value AS value_text, valuenum AS value_number, valueuom
    FROM {routed_events_sql("chartevents")} WHERE label ILIKE '%dialysis%'
    UNION ALL
    SELECT 'procedureevents', itemid, label, hadm_id, stay_id, endtime, NULL, value, valueuom
    FROM {routed_events_sql("procedureevents")} WHERE label ILIKE '%dialysis%'
"""

SEQUENCE_CHART_EVENTS = """
    SELECT hadm_id, row_number() OVER history AS ordinal, charttime, storetime, itemid, value,
           (epoch_us(charttime) - epoch_us(lag(charttime) OVER history)) // 1000000 AS seconds_since_previous
    FROM chartevents
    WINDOW history AS (PARTITION BY hadm_id ORDER BY charttime, storetime, itemid, value)
"""

FULL_ITEM_EVENTS = """
    SELECT itemid, label, abbreviation, linksto, category, unitname, param_type, subject_id, hadm_id, stay_id,
           charttime, starttime, endtime, storetime, value_text, value_number, value_time, valuenum, valueuom, orderid,
           linkorderid, statusdescription, rate, rateuom, amount, amountuom, totalamount, totalamountuom,
           originalamount, originalrate, ordercategoryname, secondaryordercategoryname, ordercategorydescription
    FROM (
        SELECT * RENAME (value AS value_text), 'chartevents' AS linksto FROM chartevents
        UNION ALL BY NAME SELECT * RENAME (value AS value_number), 'procedureevents' AS linksto FROM procedureevents
        UNION ALL BY NAME SELECT * RENAME (value AS value_number), 'outputevents' AS linksto FROM outputevents
        UNION ALL BY NAME SELECT * RENAME (value AS value_time), 'datetimeevents' AS linksto FROM datetimeevents
        UNION ALL BY NAME SELECT *, 'inputevents' AS linksto FROM inputevents
        UNION ALL BY NAME SELECT *, 'ingredientevents' AS linksto FROM ingredientevents
    ) JOIN d_items USING (itemid, linksto)
    WHERE label ILIKE '%velaphrine%' OR label ILIKE '%dialysis%'
"""

LAB_EVENTS = f"""
    SELECT e.*, label, fluid, s.category AS lab_category
    FROM labevents e JOIN d_items USING (itemid) LEFT JOIN {sheet("labs")} s USING (itemid)
    WHERE hadm_id IS NOT NULL AND linksto = 'labevents' AND regexp_matches(label, 'calcium|sodium|creatinine', 'i')
"""
