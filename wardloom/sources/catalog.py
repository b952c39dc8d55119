"""Catalog of source tables, with their modules and schemas."""

from __future__ import annotations

# Source table names by module directory: hospital-wide records (hosp) and intensive care records (icu).
MODULES = {
    "hosp": (
        "admissions",
        "d_hcpcs",
        "d_icd_diagnoses",
        "d_icd_procedures",
        "d_labitems",
        "diagnoses_icd",
        "drgcodes",
        "emar",
        "emar_detail",
        "hcpcsevents",
        "labevents",
        "microbiologyevents",
        "omr",
        "patients",
        "pharmacy",
        "poe",
        "poe_detail",
        "prescriptions",
        "procedures_icd",
        "provider",
        "services",
        "transfers",
    ),
    "icu": (
        "caregivers",
        "chartevents",
        "d_items",
        "datetimeevents",
        "icustays",
        "ingredientevents",
        "inputevents",
        "outputevents",
        "procedureevents",
    ),
}

# Reference tables outside any module: the union of the curated mapping sheets, and the pharmacy's dose units.
MAPPING_TABLE = "mapping_rows"
DOSE_TIERS_TABLE = "dose_tiers"

_STAY_EVENT_COLUMNS = {
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "stay_id": "bigint",
    "itemid": "bigint",
}
_CHART_TIME_COLUMNS = {"charttime": "timestamp_ntz", "storetime": "timestamp_ntz"}
_INTERVAL_COLUMNS = {"starttime": "timestamp_ntz", "endtime": "timestamp_ntz"}
_STAY_TIME_COLUMNS = {"intime": "timestamp_ntz", "outtime": "timestamp_ntz"}

# Columns read by the jobs. Source files may have narrower numeric types and additional columns.
COLUMNS = {
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "anchor_age": "bigint",
        "anchor_year": "bigint",
        "anchor_year_group": "string",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
        "discharge_location": "string",
        "race": "string",
    },
    "transfers": {
        "transfer_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "eventtype": "string",
        "careunit": "string",
        **_STAY_TIME_COLUMNS,
    },
    "labevents": {
        "labevent_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "itemid": "bigint",
        **_CHART_TIME_COLUMNS,
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "comments": "string",
    },
    "d_labitems": {
        "itemid": "bigint",
        "label": "string",
        "fluid": "string",
        "category": "string",
    },
    "d_items": {
        "itemid": "bigint",
        "label": "string",
        "abbreviation": "string",
        "linksto": "string",
        "category": "string",
        "unitname": "string",
        "param_type": "string",
        "fluid": "string",
    },
    "icustays": {
        "stay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        **_STAY_TIME_COLUMNS,
    },
    "chartevents": {
        **_STAY_EVENT_COLUMNS,
        **_CHART_TIME_COLUMNS,
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
    },
    "datetimeevents": {
        **_STAY_EVENT_COLUMNS,
        **_CHART_TIME_COLUMNS,
        "value": "timestamp_ntz",
    },
    "procedureevents": {
        "orderid": "bigint",
        **_STAY_EVENT_COLUMNS,
        **_INTERVAL_COLUMNS,
        "storetime": "timestamp_ntz",
        "value": "double",
        "valueuom": "string",
    },
    "inputevents": {
        **_STAY_EVENT_COLUMNS,
        "linkorderid": "bigint",
        **_INTERVAL_COLUMNS,
        "storetime": "timestamp_ntz",
        "statusdescription": "string",
        "rate": "double",
        "rateuom": "string",
        "amount": "double",
        "amountuom": "string",
        "totalamount": "double",
        "totalamountuom": "string",
        "originalamount": "double",
        "originalrate": "double",
        "ordercategoryname": "string",
        "secondaryordercategoryname": "string",
        "ordercategorydescription": "string",
    },
    "ingredientevents": {
        **_STAY_EVENT_COLUMNS,
        **_INTERVAL_COLUMNS,
        "rate": "double",
        "amount": "double",
    },
    "outputevents": {
        **_STAY_EVENT_COLUMNS,
        **_CHART_TIME_COLUMNS,
        "value": "double",
        "valueuom": "string",
    },
    DOSE_TIERS_TABLE: {
        "line_no": "bigint",
        "med_category": "string",
        "dose_unit": "string",
        "base_points": "bigint",
        "three_above": "double",
        "four_above": "double",
    },
    MAPPING_TABLE: {
        "line_no": "bigint",
        "sheet": "string",
        "itemid": "bigint",
        "source_name": "string",
        "category": "string",
        "detail": "string",
        "decision": "string",
        "note": "string",
    },
}

# Declared columns that are read as null if missing. Lab tests may have a separate dictionary table.
OPTIONAL_COLUMNS = {"d_items": ("fluid",), MAPPING_TABLE: ("note",)}


def get_module(table: str) -> str:
    """Return the module directory that contains a source table."""
    for module, tables in MODULES.items():
        if table in tables:
            return module
    raise ValueError(f"Unknown source table: {table!r}")


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    if table not in COLUMNS:
        raise ValueError(f"No schema is declared for source table {table!r}")
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
