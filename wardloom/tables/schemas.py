"""Output schemas defining each table's column names, types and order.

A ``_name`` column holds the source text, the matching ``_category`` column holds the controlled
vocabulary term, and a ``_dttm`` column holds a UTC timestamp. Columns with no source data are
included and set to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wardloom.functions.clock import LocalClock
from wardloom.operators.conform import conform_to_schema

FORMAT_VERSION = "2.0"


def _schema(*names: str, **type_overrides: DataType) -> StructType:
    def resolve_type(name: str) -> DataType:
        return type_overrides.get(
            name, TimestampType() if name.endswith("_dttm") else StringType()
        )

    return StructType([StructField(name, resolve_type(name)) for name in names])


PATIENT_SCHEMA = _schema(
    "patient_id",
    "race_name",
    "race_category",
    "ethnicity_name",
    "ethnicity_category",
    "sex_name",
    "sex_category",
    "birth_date",
    "death_dttm",
    "language_name",
    "language_category",
    birth_date=TimestampNTZType(),
)

HOSPITALIZATION_SCHEMA = _schema(
    "patient_id",
    "hospitalization_id",
    "hospitalization_joined_id",
    "admission_dttm",
    "discharge_dttm",
    "age_at_admission",
    "admission_type_name",
    "admission_type_category",
    "discharge_name",
    "discharge_category",
    "zipcode_nine_digit",
    "zipcode_five_digit",
    "census_block_code",
    "census_block_group_code",
    "census_tract",
    "state_code",
    "county_code",
    age_at_admission=LongType(),
)

ADT_SCHEMA = _schema(
    "patient_id",
    "hospitalization_id",
    "hospital_id",
    "in_dttm",
    "out_dttm",
    "location_name",
    "location_category",
)

ADT_WITH_LOCATION_TYPE_SCHEMA = _schema(*ADT_SCHEMA.names, "location_type")

VITALS_SCHEMA = _schema(
    "hospitalization_id",
    "recorded_dttm",
    "vital_name",
    "vital_category",
    "vital_value",
    "meas_site_name",
    vital_value=DoubleType(),
)

LABS_SCHEMA = _schema(
    "hospitalization_id",
    "lab_order_dttm",
    "lab_collect_dttm",
    "lab_result_dttm",
    "lab_order_name",
    "lab_order_category",
    "lab_name",
    "lab_category",
    "lab_value",
    "lab_value_numeric",
    "reference_unit",
    "lab_specimen_name",
    "lab_specimen_category",
    "lab_loinc_code",
    lab_value_numeric=DoubleType(),
)

PATIENT_ASSESSMENTS_SCHEMA = _schema(
    "hospitalization_id",
    "recorded_dttm",
    "assessment_name",
    "assessment_category",
    "assessment_group",
    "numerical_value",
    "categorical_value",
    "text_value",
    numerical_value=DoubleType(),
)

RESPIRATORY_TEXT_COLUMNS = ("device_name", "vent_brand_name", "mode_name")
RESPIRATORY_SETTING_COLUMNS = (
    "fio2_set",
    "lpm_set",
    "tidal_volume_set",
    "resp_rate_set",
    "pressure_control_set",
    "pressure_support_set",
    "flow_rate_set",
    "peak_inspiratory_pressure_set",
    "inspiratory_time_set",
    "peep_set",
    "tidal_volume_obs",
    "resp_rate_obs",
    "plateau_pressure_obs",
    "peak_inspiratory_pressure_obs",
    "peep_obs",
    "minute_vent_obs",
    "mean_airway_pressure_obs",
)

RESPIRATORY_SUPPORT_SCHEMA = _schema(
    "hospitalization_id",
    "recorded_dttm",
    "device_name",
    "device_category",
    "vent_brand_name",
    "mode_name",
    "mode_category",
    "tracheostomy",
    *RESPIRATORY_SETTING_COLUMNS,
    tracheostomy=BooleanType(),
    **dict.fromkeys(RESPIRATORY_SETTING_COLUMNS, DoubleType()),
)

MEDICATION_ADMIN_CONTINUOUS_SCHEMA = _schema(
    "hospitalization_id",
    "med_order_id",
    "admin_dttm",
    "med_name",
    "med_category",
    "med_group",
    "med_route_name",
    "med_route_category",
    "med_dose",
    "med_dose_unit",
    "mar_action_name",
    "mar_action_category",
    med_dose=DoubleType(),
)

MEDICATION_ADMIN_INTERMITTENT_SCHEMA = _schema(
    "hospitalization_id",
    "med_order_id",
    "admin_dttm",
    "med_name",
    "med_category",
    "med_group",
    "med_dose",
    "med_dose_unit",
    "mar_action_name",
    med_dose=DoubleType(),
)

POSITION_SCHEMA = _schema(
    "hospitalization_id", "recorded_dttm", "position_name", "position_category"
)

CRRT_EVENTS_SCHEMA = _schema(
    "hospitalization_id",
    "recorded_dttm",
    "itemid",
    "label",
    "variable",
    "value",
    "valueuom",
    itemid=LongType(),
)

CRRT_NUMERIC_COLUMNS = (
    "pump_speed",
    "bath_flow",
    "make_up_before",
    "make_up_after",
    "fluid_removed",
)

CRRT_THERAPY_SCHEMA = _schema(
    "hospitalization_id",
    "recorded_dttm",
    "method",
    *CRRT_NUMERIC_COLUMNS,
    **dict.fromkeys(CRRT_NUMERIC_COLUMNS, DoubleType()),
)


def to_output(
    df: DataFrame, schema: StructType, clock: LocalClock, **source_columns: str
) -> DataFrame:
    """Conform a DataFrame to an output schema, casting source IDs to strings and converting local times to UTC.

    Every table builder calls this last because numeric IDs shuffle faster than strings, and because time zone
    conversion collapses some timestamps and nulls others, which must not affect deduplication.
    """
    return conform_to_schema(
        df,
        schema,
        {"patient_id": "subject_id", "hospitalization_id": "hadm_id", **source_columns},
        clock,
    )
