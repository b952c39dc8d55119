"""DuckDB reference queries for the profiling and search jobs."""

from wardloom.sources.sql import sheet


def _histogram_sql(table: str, column: str, counts: str = "text <> ''") -> str:
    """Build a correlated subquery for the histogram of ``column`` for dictionary row ``d``, filtered by ``counts``."""
    return f"""(
        SELECT string_agg(text || ': ' || n, ', ' ORDER BY n DESC, text)
        FROM (SELECT itemid, {column} AS text, count(*) AS n FROM {table} GROUP BY ALL) h
        WHERE h.itemid = d.itemid AND {counts})"""


def _profile_sql(table: str, item_columns: str, statistics: str) -> str:
    return f"""
        SELECT d.itemid, {item_columns}, count(e.itemid) AS event_count, {statistics}
        FROM d_items d LEFT JOIN {table} e ON e.itemid = d.itemid WHERE linksto = '{table}'
        GROUP BY d.itemid, {item_columns}"""


def _range_sql(value_expr: str) -> str:
    return f"min({value_expr}) AS min_value, avg({value_expr}) AS mean_value, max({value_expr}) AS max_value"


_FLOW_AGGREGATES = ", ".join(
    f"{agg}({name}) AS {agg}_{name}"
    for name in ("rate", "amount")
    for agg in ("min", "median", "max")
)

PROFILE_CHART_ITEMS = _profile_sql(
    "chartevents",
    "label, abbreviation, category, unitname, param_type",
    f"""{_range_sql("if(param_type = 'Numeric', valuenum, NULL)")},
        CASE WHEN param_type IN ('Text', 'Checkbox') THEN {_histogram_sql("chartevents", "value")} END AS value_histogram
    """,
)

PROFILE_PROCEDURE_ITEMS = _profile_sql(
    "procedureevents", "label, category", _range_sql("value")
)

PROFILE_DATETIME_ITEMS = _profile_sql(
    "datetimeevents", "label, category", "min(value) AS earliest, max(value) AS latest"
)

PROFILE_INGREDIENT_ITEMS = _profile_sql(
    "ingredientevents", "label, unitname", _FLOW_AGGREGATES
)

PROFILE_INPUT_ITEMS = _profile_sql(
    "inputevents",
    "label",
    f"""{_FLOW_AGGREGATES},
        {_histogram_sql("inputevents", "amountuom")} AS amountuom_instances,
        {_histogram_sql("inputevents", "rateuom")} AS rateuom_instances,
        {_histogram_sql("inputevents", "ordercategoryname")} AS ordercategoryname_instances,
        {_histogram_sql("inputevents", "secondaryordercategoryname")} AS secondaryordercategoryname_instances,
        {_histogram_sql("inputevents", "ordercategorydescription")} AS ordercategorydescription_instances
    """,
)

_PROFILES = f"""
    ({PROFILE_CHART_ITEMS}) UNION ALL BY NAME ({PROFILE_PROCEDURE_ITEMS})
    UNION ALL BY NAME ({PROFILE_DATETIME_ITEMS}) UNION ALL BY NAME ({PROFILE_INPUT_ITEMS})
    UNION ALL BY NAME ({PROFILE_INGREDIENT_ITEMS})
"""

MEDICATION_SHEET_DRAFT = f"""
    SELECT kw, d.itemid, d.label, d.abbreviation, linksto, d.category, d.unitname, d.param_type,
           m.category AS mapped_category, p.* EXCLUDE (itemid, label, abbreviation, category, unitname, param_type)
    FROM (SELECT lookup_key AS kw FROM {sheet("med_groups")} UNION SELECT 'fluid')
    LEFT JOIN d_items d ON contains(lower(d.label), lower(kw)) AND linksto <> 'labevents'
    LEFT JOIN (SELECT lookup_key, category FROM {sheet("medications")}) m ON lookup_key = CAST(d.itemid AS VARCHAR)
    LEFT JOIN ({_PROFILES}) p ON p.itemid = d.itemid
"""

ITEM_VALUE_COUNTS = """
    WITH texts AS (
        SELECT 'chartevents' AS linksto, itemid, 'value' AS column_name, value FROM chartevents
        WHERE itemid IN (SELECT itemid FROM d_items WHERE param_type IN ('Text', 'Checkbox'))
        UNION ALL SELECT 'labevents', itemid, 'valueuom', valueuom FROM labevents
        UNION ALL SELECT 'inputevents', itemid, name, value FROM (
            UNPIVOT inputevents
            ON amountuom, rateuom, ordercategoryname, secondaryordercategoryname, ordercategorydescription)
    )
    SELECT linksto AS source_table, itemid, label, column_name, value, count(*) AS value_count,
           count(*) / sum(count(*)) OVER (PARTITION BY itemid, column_name) AS share,
           row_number() OVER (PARTITION BY itemid, column_name ORDER BY count(*) DESC, value) AS place
    FROM texts JOIN d_items USING (itemid, linksto) WHERE value <> ''
    GROUP BY linksto, itemid, label, column_name, value
"""

SEARCH_ITEMS = f"""
    WITH profiles AS ({_PROFILES})
    SELECT kw, CAST(row_number() OVER (PARTITION BY kw ORDER BY event_count DESC, d.itemid) AS INTEGER) AS place,
           d.itemid, d.label, linksto, d.param_type, event_count, min_value, mean_value, max_value, value_histogram,
           earliest, latest, median_rate, median_amount
    FROM (VALUES ('dialysis'), ('pressure'), ('zzzz')) keywords(kw)
    JOIN d_items d ON d.label ILIKE '%' || kw || '%' AND linksto <> 'labevents'
    LEFT JOIN profiles p ON p.itemid = d.itemid
"""

SEARCH_LAB_ITEMS = f"""
    SELECT d.itemid, label, CAST(row_number() OVER (ORDER BY count(*) DESC, d.itemid) AS INTEGER) AS place,
           count(*) AS event_count, {_range_sql("valuenum")},
           {_histogram_sql("labevents", "valueuom", counts="text IS NOT NULL")} AS uom_instances
    FROM d_items d JOIN labevents e ON e.itemid = d.itemid
    WHERE linksto = 'labevents' AND fluid = 'Blood'
      AND (label ILIKE '%calcium%' OR label ILIKE '%sodium%' OR label ILIKE '%creatinine%')
    GROUP BY d.itemid, label
"""

# DuckDB measures edit distance in bytes, so each non-ASCII character in a label is first replaced with a single byte.
SUGGESTED_MEDICATION_CATEGORIES = f"""
    WITH used AS (
        SELECT itemid, label, count(*) AS event_count
        FROM inputevents JOIN d_items USING (itemid) WHERE linksto = 'inputevents' GROUP BY ALL
    ), pairs AS (
        SELECT used.itemid, lookup_key, regexp_replace(lower(trim(label, ' ')), '[^[:ascii:]]', '?', 'g') AS a,
               lower(trim(lookup_key, ' ')) AS b, greatest(length(a), length(b)) AS n,
               CASE WHEN contains(a, b) THEN 100 ELSE 100e0 * (n - levenshtein(a, b)) / n END AS score
        FROM used, {sheet("med_groups")}
    )
    SELECT used.*, lookup_key AS suggested_category, score
    FROM used LEFT JOIN pairs ON pairs.itemid = used.itemid AND score >= 80
    QUALIFY row_number() OVER (PARTITION BY used.itemid ORDER BY score DESC, length(lookup_key) DESC, lookup_key) = 1
"""
