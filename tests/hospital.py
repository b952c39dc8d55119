"""Source tables for tests. All patients, events and vocabulary entries are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardloom.scores.braden import QUESTIONS
from wardloom.sources.catalog import COLUMNS, get_schema_ddl
from wardloom.sources.reader import Sources, replace_nan_with_null

PULSE = 300001
PULSE_BY_HAND = 300002
MEAN_PRESSURE = 300003
BREATHS = 300004
SATURATION = 300005
UNSORTED_SIGN = 300006
UNLISTED_SIGN = 300007
MISROUTED_SIGN = 300008
POUNDS = 226531
FAHRENHEIT = 223761
CELSIUS = 223762
SITE = 224642
DEVICE = 226732
BRAND = 223848
MODE = 229314
MASK_MODE = 227577
TRACHEOSTOMY = 225448
OXYGEN = 300011
PEEP = 220339
OWN_BREATH_SIZE = 224421
BREATH_SIZE = 224685
OTHER_BREATH_SIZE = 224686
SODIUM, SODIUM_STRIP, PO2, LACTATE, CREATININE, PLATELETS, BILIRUBIN = range(
    70001, 70008
)
CALCIUM = 50808
TROPONIN = 51003
CHARTED_PO2 = 300021
PRESSOR, STRONG_PRESSOR, DOPAMINE, SEDATIVE, WATER, LINE_PLACED = range(300031, 300037)
URINE, DRAIN = 360001, 360003
MOTOR = 223901
VERBAL = 223900
EYES = 220739
RASS = 228096
POSITION = 224093

# This date falls in standard time, so UTC is five hours ahead of local time.
DAY_ONE = datetime(2031, 1, 10)


def at(hours: float = 0, minutes: float = 0) -> datetime:
    """Return the local wall-clock time at the given offset from midnight on ``DAY_ONE``."""
    return DAY_ONE + timedelta(hours=hours, minutes=minutes)


def utc_at(hours: float = 0, minutes: float = 0) -> datetime:
    return at(hours + 5, minutes)


_NUMERIC_VALUES = [
    "80",
    "80.0",
    " 80 ",
    "8e1",
    "64",
    "97.25",
    "0",
    "-3",
    ".5",
    "12,5",
    "NaN",
    "80\n",
    "",
    None,
]
_SETTING_VALUES = [
    "0.2",
    "0.21",
    "1",
    "1.5",
    "20",
    "40",
    "100",
    "101",
    "None",
    "n/a",
    None,
]
_DEVICES = [
    "Tube",
    "Tube",
    "Tube",
    "Prongs",
    " Prongs",
    "Trach mask ",
    "Tracheostomy tube",
    "Hood",
    "None",
    "",
    None,
]
_MODES = ["Volume", "Volume ", "Support", "Idle", "Odd", "None", None]
_ASSESSMENT_ANSWERS = [
    "Yes",
    "Yes",
    "Yes (3 errors)",
    "No",
    "Not assessed",
    "yes",
    "Unable",
    None,
]
_PAIN_VALUES = [
    "Relaxed",
    "Tense",
    "Very Tense",
    "Very rigid",
    "Absence",
    "Restless",
    "moaning or sobbing",
    "tense",
    None,
]

# Chart item id -> (label, mapping sheet, mapped category, possible charted values).
CHART_ITEMS = {
    PULSE: ("Pulse", "vitals", "heart_rate", _NUMERIC_VALUES),
    PULSE_BY_HAND: ("Pulse by hand", "vitals", "heart_rate", _NUMERIC_VALUES),
    MEAN_PRESSURE: ("Mean PRESSURE", "vitals", "map", _NUMERIC_VALUES),
    BREATHS: ("Breaths", "vitals", "respiratory_rate", _NUMERIC_VALUES),
    SATURATION: ("Saturation", "vitals", "spo2", _NUMERIC_VALUES),
    UNSORTED_SIGN: (None, "vitals", None, _NUMERIC_VALUES),
    POUNDS: ("Weight in pounds", "vitals", "weight_kg", _NUMERIC_VALUES),
    FAHRENHEIT: (
        "Fahrenheit",
        "vitals",
        "temp_c",
        [*_NUMERIC_VALUES, "98.69", "32.63"],
    ),
    CELSIUS: ("Celsius", "vitals", "temp_c", ["37.25", "warm", None]),
    SITE: ("Site", "vitals", "temp_c", ["Ear", "Mouth", "", None]),
    DEVICE: ("Device", "respiratory", "device_name", _DEVICES),
    BRAND: ("Brand", "respiratory", "vent_brand_name", ["Bellows", "None"]),
    MODE: ("Mode", "respiratory", "mode_name", _MODES),
    MASK_MODE: ("Mask mode", "respiratory", "mode_name", _MODES),
    OXYGEN: ("Oxygen", "respiratory", "fio2_set", _SETTING_VALUES),
    PEEP: ("End pressure", "respiratory", "peep_set", _SETTING_VALUES),
    OWN_BREATH_SIZE: (
        "Own breath size",
        "respiratory",
        "tidal_volume_obs",
        _SETTING_VALUES,
    ),
    BREATH_SIZE: ("Breath size", "respiratory", "tidal_volume_obs", _SETTING_VALUES),
    OTHER_BREATH_SIZE: (
        "Other breath size",
        "respiratory",
        "tidal_volume_obs",
        _SETTING_VALUES,
    ),
    300012: ("Alarm", "respiratory", None, _SETTING_VALUES),
    CHARTED_PO2: ("Charted oxygen tension", "labs", "po2_arterial", _NUMERIC_VALUES),
    226457: (
        "Dialysis fluid removed",
        "dialysis",
        "removed",
        [*_NUMERIC_VALUES, "4000"],
    ),
    224154: ("Dialysis flow", "dialysis", "flow", _NUMERIC_VALUES),
    226499: ("Dialysis output", None, None, _NUMERIC_VALUES),
    MOTOR: ("Motor", None, None, ["1", "4", "6", None]),
    VERBAL: ("Verbal", None, None, ["1", "5", "No Response-ETT", None]),
    EYES: ("Eyes", None, None, ["1", "4", "No Response-ETT"]),
    RASS: (
        "Sedation",
        None,
        None,
        ["-5 Deep", "-4 Deep", " 0 Calm", "0", "+1 Restless", "Calm", "", None],
    ),
    POSITION: (
        "Position",
        None,
        None,
        ["Prone", "Prone ", "prone", "Supine", "", None],
    ),
    **{
        224054 + index: (label, None, None, [*answers * 6, "Unsure", None])
        for index, (label, (_, answers)) in enumerate(QUESTIONS.items())
    },
    228300: ("Old mental status", None, None, _ASSESSMENT_ANSWERS),
    228337: ("CAM-ICU MS Change", None, None, _ASSESSMENT_ANSWERS),
    228301: ("CAM-ICU Inattention", None, None, _ASSESSMENT_ANSWERS),
    228302: ("CAM-ICU RASS LOC", None, None, _ASSESSMENT_ANSWERS),
    228303: ("CAM-ICU Disorganized thinking", None, None, _ASSESSMENT_ANSWERS),
    228334: ("CAM-ICU Altered LOC", None, None, _ASSESSMENT_ANSWERS),
    229324: (None, None, None, _ASSESSMENT_ANSWERS),
    224717: ("Trial passed", None, None, ["Yes", "No", "Yes ", None]),
    224833: ("Trial deferred", None, None, ["Yes", "Too sleepy", None]),
    229698: ("Pain-Facial", None, None, _PAIN_VALUES),
    229696: ("Pain-Body", None, None, _PAIN_VALUES),
    229691: ("Pain-Muscle", None, None, _PAIN_VALUES),
    229695: ("Pain-Vocal", None, None, _PAIN_VALUES),
}

# Non-chart item id -> (label, event table, mapping sheet, mapped category).
OTHER_ITEMS = {
    SODIUM: ("Sodium", "labevents", "labs", "sodium"),
    SODIUM_STRIP: ("SODIUM strip", "labevents", "labs", "sodium"),
    PO2: ("Oxygen tension", "labevents", "labs", "po2_arterial"),
    LACTATE: ("Lactate", "labevents", "labs", "lactate"),
    CREATININE: ("Creatinine", "labevents", "labs", "creatinine"),
    PLATELETS: (None, "labevents", "labs", "platelet_count"),
    BILIRUBIN: ("Bilirubin", "labevents", "labs", "bilirubin_total"),
    CALCIUM: ("Free calcium", "labevents", "labs", "calcium_ionized"),
    TROPONIN: ("Troponin", "labevents", "labs", "troponin_t"),
    PRESSOR: ("Norepinephrine", "inputevents", "medications", "norepinephrine"),
    STRONG_PRESSOR: ("Norepinéphrine", "inputevents", "medications", "norepinephrine"),
    DOPAMINE: (" Dopamin ", "inputevents", "medications", "dopamine"),
    SEDATIVE: ("Dialysis sedative", "inputevents", "medications", None),
    TRACHEOSTOMY: ("Tracheostomy", "procedureevents", "respiratory", "tracheostomy"),
    226237: ("Open tracheostomy", "procedureevents", "respiratory", "tracheostomy"),
    225441: ("Dialysis run", "procedureevents", None, None),
    225802: ("Dialysis session", "procedureevents", None, None),
    WATER: ("Dialysis water", "ingredientevents", None, None),
    LINE_PLACED: ("Dialysis line placed", "datetimeevents", None, None),
    URINE: ("Urine", "outputevents", None, None),
    DRAIN: ("Dialysis drain fluid", "outputevents", None, None),
    MISROUTED_SIGN: ("Pressure bag output", "outputevents", "vitals", "map"),
}

ITEM_DICTIONARY = [
    *(
        {
            "itemid": item,
            "label": label,
            "abbreviation": label,
            "linksto": "chartevents",
        }
        | {"param_type": "Numeric" if "1" in values or "80" in values else "Text"}
        for item, (label, _, _, values) in CHART_ITEMS.items()
    ),
    *(
        {
            "itemid": item,
            "label": label,
            "linksto": table,
            "fluid": "Urine" if item == CREATININE else "Blood",
        }
        for item, (label, table, _, _) in OTHER_ITEMS.items()
    ),
]

# Rows of (sheet, source_name, category, detail).
_TEXT_MAPPINGS = [
    ("devices", "Tube", "IMV", None),
    ("devices", "Tracheostomy tube", "IMV", None),
    ("devices", "Trach mask", "Trach Collar", None),
    ("devices", "Prongs", "Nasal Cannula", None),
    ("modes", "Volume", "Assist Control-Volume Control", None),
    ("modes", "Support", "Own invention", None),
    ("modes", "Idle", "NO MAPPING", None),
    ("care_units", "East ICU", "icu", "medical"),
    ("care_units", "West ICU", "icu", None),
    ("care_units", "Ward", "ward", None),
    ("care_units", "Unknown", "other", None),
    ("discharge", "DIED", "Expired", None),
    ("race", "WHITE", "White", "Non-Hispanic"),
    ("race", "WHITE, ABROAD", "White", "Non-Hispanic"),
    ("race", "ASIAN", "Asian", "Non-Hispanic"),
    ("race", "HISPANIC", "Other", "Hispanic"),
    ("race", "UNKNOWN", "Unknown", "Unknown"),
    ("med_groups", "norepinephrine", "vasoactives", None),
    ("med_groups", "epinephrine", "vasoactives", None),
    ("med_groups", "dopamine", "vasoactives", None),
    ("assessment_groups", "gcs_total", "consciousness", None),
    ("lab_categories", "sodium", "sodium", None),
    ("lab_categories", "lactate", None, None),
]

MAPPINGS = [
    *(
        {
            "sheet": sheet,
            "itemid": item,
            "source_name": label,
            "category": category,
            "decision": "TO MAP, AS IS",
        }
        | {"detail": {"dialysis": "crrt_settings", "labs": "mmol/L"}.get(sheet)}
        for item, label, sheet, category in [
            *(
                (item, label, sheet, category)
                for item, (label, sheet, category, _) in CHART_ITEMS.items()
            ),
            *(
                (item, label, sheet, category)
                for item, (label, _, sheet, category) in OTHER_ITEMS.items()
            ),
            (UNLISTED_SIGN, "Not in the dictionary", "vitals", "map"),
        ]
        if sheet
    ),
    *(
        dict(zip(("sheet", "source_name", "category", "detail"), row, strict=True))
        for row in _TEXT_MAPPINGS
    ),
]

_UNIQUE_ID_COLUMNS = {
    "mapping_rows": "line_no",
    "transfers": "transfer_id",
    "labevents": "labevent_id",
}
_UNIQUE_ID_COLUMNS |= {
    "procedureevents": "orderid",
    "admissions": "hadm_id",
    "dose_tiers": "line_no",
}
_DEFAULTS = {
    "subject_id": 1,
    "hadm_id": 1,
    "stay_id": 1,
    "charttime": DAY_ONE,
    "admittime": DAY_ONE,
}


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. By default, ids are 1 and unique ids increment from 1."""
    arrow_types = {
        "bigint": pa.int64(),
        "double": pa.float64(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    schema = pa.schema(
        [
            (name, arrow_types.get(dtype, pa.string()))
            for name, dtype in COLUMNS[table].items()
        ]
    )
    records = [
        {**_DEFAULTS, _UNIQUE_ID_COLUMNS.get(table): row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def to_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return replace_nan_with_null(
        spark.createDataFrame(to_arrow(table, rows), get_schema_ddl(table)), table
    )


def _with_default_tables(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    empty_tables = {table: [] for table in COLUMNS if table != "d_labitems"}
    return {
        **empty_tables,
        "d_items": ITEM_DICTIONARY,
        "mapping_rows": MAPPINGS,
        **tables,
    }


def make_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Build ``Sources`` from the given rows and the default vocabulary, leaving all other tables empty."""
    frames = {
        table: to_dataframe(spark, table, rows)
        for table, rows in _with_default_tables(tables).items()
    }
    return Sources(spark).with_frames(**frames)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables as Parquet files, using the same defaults as ``make_sources``.

    Column statistics are disabled because DuckDB would infer from them that there are no NaN values.
    """
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in _with_default_tables(tables).items():
        pq.write_table(
            to_arrow(table, rows),
            output_dir / f"{table}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def make_chart_event(
    itemid: int, value: str | None, charttime: datetime = DAY_ONE, **columns: object
) -> dict:
    """Build a chart event row, parsing ``valuenum`` from ``value`` when it is numeric."""
    try:
        valuenum = float(value)
    except (TypeError, ValueError):
        valuenum = None
    return {
        "itemid": itemid,
        "value": value,
        "valuenum": valuenum,
        "charttime": charttime,
        **columns,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows from small sets of ids, times and values to force ties, duplicates and boundary cases.

    Hospitalizations span both daylight saving time (DST) transitions and the point after which DST no longer applies.
    """
    rng = random.Random(seed)
    pick = rng.choice
    dates = {1: "2037-03-07", 2: "2037-10-31", 3: "2037-12-31", 5: "2040-07-01"}
    admit_times = {
        hadm_id: datetime.fromisoformat(date) for hadm_id, date in dates.items()
    }
    hour_offsets = [0, 1, 2, 4, 6, 12, 23, 24, 25, 25.5, 26, 26.5, 27, 48, 51, 75, 99.5]

    def pick_event_time(hadm_id: int) -> datetime:
        return admit_times[hadm_id] + timedelta(
            hours=pick(hour_offsets), microseconds=pick([0] * 15 + [1])
        )

    def add_random_offset(
        start: datetime, *offset_choices: float | None
    ) -> datetime | None:
        offset = pick(offset_choices)
        return None if offset is None else start + timedelta(hours=offset)

    def generate_events(count: int, make_row) -> list[dict]:
        rows = []
        for hadm_id in rng.choices(list(admit_times), k=count):
            stay_id = hadm_id * 10 + pick([0, 0, 1, 2])
            ids = {
                "subject_id": pick([hadm_id] * 9 + [9]),
                "hadm_id": hadm_id,
                "stay_id": stay_id,
            }
            start = pick_event_time(hadm_id)
            rows.append(
                {
                    **ids,
                    "storetime": add_random_offset(start, 0, 0.5, 1, 1.5, -1, None),
                    **make_row(start),
                }
            )
        return rows + rng.sample(rows, count // 10)

    def make_chart_row(time: datetime) -> dict:
        item = pick([*CHART_ITEMS, DEVICE, UNLISTED_SIGN, MISROUTED_SIGN])
        return make_chart_event(
            item,
            pick(CHART_ITEMS.get(item, CHART_ITEMS[PULSE])[3]),
            time,
            valueuom=pick(["a", "b", None]),
        )

    def make_lab_row(time: datetime) -> dict:
        return {
            "itemid": pick(
                [item for item in OTHER_ITEMS if item < 100_000]
                + [SODIUM, PO2, 79999, CHARTED_PO2]
            ),
            "charttime": pick([time] * 9 + [None]),
            "value": pick(["80", "___", "high", "", None]),
            "valuenum": pick(
                [80.0, 80.0, 64.0, 1.2, 0.00002, 12500.0, 0.0, float("nan"), None]
            ),
            "valueuom": pick(["mmol/L", "MMOL/L", "", None]),
            "comments": pick(
                [
                    "<80.",
                    "-1.2",
                    "NOT DONE 4",
                    "Unable.\nPTT>64",
                    "unable 7",
                    "٣",
                    "",
                    None,
                ]
            ),
            **pick([{}] * 9 + [{"hadm_id": None}]),
        }

    def make_procedure_row(time: datetime) -> dict:
        return {
            "itemid": pick([225441, 225441, 225802, 225802, TRACHEOSTOMY, 226237]),
            "starttime": time,
            "endtime": add_random_offset(time, 0, 1, 3, 25, -1, -3),
            "value": pick([1.0, 2.0, 0.0, 100.0, 7.5, None]),
            "valueuom": pick(["min", "hour", None]),
        }

    def make_infusion_row(time: datetime) -> dict:
        return {
            "itemid": pick(
                [PRESSOR, PRESSOR, STRONG_PRESSOR, DOPAMINE, SEDATIVE, WATER]
            ),
            "linkorderid": pick([9, 10, None]),
            "starttime": time,
            "endtime": add_random_offset(time, 0, 0.5, 1, 1, 2, 24),
            "statusdescription": pick(
                ["ChangeDose/Rate", "Paused", "Stopped", "FinishedRunning", None]
            ),
            "rate": pick([10.0, 9.5, 9.0, 5.0, 0.1, 0.0, -1.0, -2.0, None]),
            "rateuom": pick(["mcg/kg/min", " MG/h", "mL/h", "", None]),
            "amount": (amount := pick([1.0, 2.5, 40.0, float("nan")])),
            "amountuom": "mg" if amount == 1 else "mL",
            "ordercategoryname": pick(["Drip"] * 4 + ["05-Med Bolus", None]),
            "ordercategorydescription": pick(["Steady"] * 4 + ["Drug Push", None]),
        }

    def make_output_row(time: datetime) -> dict:
        volume = {
            "value": pick([0.0, 90.0, 150.0, -5.0, None]),
            "valueuom": pick(["mL", "ML", "mL ", None]),
        }
        return {
            "itemid": pick([URINE, URINE, DRAIN, PULSE]),
            "charttime": time,
            **volume,
        }

    def make_transfer_row(time: datetime) -> dict:
        return {
            "careunit": pick(
                [
                    "East ICU",
                    "East ICU",
                    "West ICU",
                    "Ward",
                    "Ward ",
                    "UNKNOWN",
                    "Unknown",
                    None,
                ]
            ),
            "intime": pick([time] * 9 + [None]),
            "outtime": add_random_offset(time, 1, 3, -48, None),
            **pick([{}] * 8 + [{"hadm_id": None}, {"hadm_id": 999}]),
        }

    def make_admission_row(hadm_id: int) -> dict:
        start = admit_times.get(
            hadm_id, admit_times[1] + timedelta(hours=6 * rng.randrange(40))
        )
        return {
            "hadm_id": hadm_id,
            "subject_id": hadm_id if hadm_id in admit_times else rng.randrange(1, 12),
            "admittime": start,
            "dischtime": add_random_offset(start, 6, 11, 12, 60, -6, None),
            "deathtime": add_random_offset(start, 25.5, 26.5, None, None, None),
            "discharge_location": pick(["DIED", "died", None]),
            "race": pick(
                [
                    "WHITE",
                    "WHITE, ABROAD",
                    "ASIAN",
                    "HISPANIC",
                    "UNKNOWN",
                    "Unlisted",
                    None,
                ]
            ),
        }

    def make_stay_row(hadm_id: int, stay_index: int) -> dict:
        start = admit_times[hadm_id] + timedelta(hours=pick([0, 1, 2, 24, 25.5]))
        ids = {
            "stay_id": hadm_id * 10 + stay_index,
            "subject_id": hadm_id,
            "hadm_id": hadm_id,
        }
        return {
            **ids,
            "intime": start,
            "outtime": add_random_offset(start, 1, 23, 48, 100, 100, 0, None),
        }

    def make_patient_row(subject_id: int) -> dict:
        return {
            "subject_id": subject_id,
            "gender": pick(["M", "F", "m", None]),
            "anchor_age": pick([50, 91, None]),
            "anchor_year": pick([2035, 2036, 2040]),
            "anchor_year_group": pick(["2008 - 2010", "2011 - 2013", "+201", None]),
        }

    return {
        "patients": [make_patient_row(subject_id) for subject_id in range(2, 14)],
        "admissions": [
            make_admission_row(hadm_id) for hadm_id in range(1, 60) if hadm_id != 3
        ],
        "icustays": [
            make_stay_row(hadm_id, stay_index)
            for hadm_id in admit_times
            for stay_index in (0, 1, 3)
        ],
        "transfers": generate_events(80, make_transfer_row),
        "chartevents": generate_events(5000, make_chart_row),
        "labevents": generate_events(900, make_lab_row),
        "procedureevents": generate_events(50, make_procedure_row),
        "inputevents": generate_events(500, make_infusion_row),
        "ingredientevents": generate_events(40, make_infusion_row),
        "datetimeevents": generate_events(
            20,
            lambda time: {
                "itemid": LINE_PLACED,
                "value": add_random_offset(time, 0, -500_000, None),
            },
        ),
        "outputevents": generate_events(200, make_output_row),
        "dose_tiers": [
            {"med_category": "dopamine", "dose_unit": "units/h", "base_points": 1},
            {
                "med_category": "dopamine",
                "dose_unit": "mg/min ",
                "base_points": 2,
                "three_above": 0.15,
            },
            {"dose_unit": "a footer"},
        ],
    }
