"""Point-in-time patient features for model training without leakage of future data.

The spine (the as-of timestamps) and the observations from all six tables are unioned into one timeline per
hospitalization and scanned once, which avoids joining each spine row to all earlier observations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, unix_micros, when

from wardloom.analysis.icu_days import explode_icu_hours, build_stay_spans
from wardloom.concurrency import run_concurrently
from wardloom.functions.clock import DAY, HOUR
from wardloom.operators.timeline import (
    Timeline,
    forward_fill,
    running_max,
    running_sum,
    scan,
)
from wardloom.scores.gcs import gcs_rows
from wardloom.scores.rass import rass_rows
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.assessments import patient_assessments_table
from wardloom.tables.labs import labs_table
from wardloom.tables.medications import medication_admin_continuous_table
from wardloom.tables.position import position_table
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.vitals import vitals_table


class Feature(NamedTuple):
    """A feature defined as the latest ``value`` in ``table`` matching ``where``, with a TTL of ``max_hours``."""

    name: str
    table: str
    value: str
    where: str = "true"
    max_hours: int | None = None


VITAL_SIGNS = ("heart_rate", "respiratory_rate", "map", "spo2", "temp_c")
LAB_TESTS = ("lactate", "creatinine")

FEATURES = (
    *(
        Feature(sign, "vitals", "vital_value", f"vital_category = '{sign}'", 4)
        for sign in VITAL_SIGNS
    ),
    *(
        Feature(test, "labs", "lab_value_numeric", f"lab_category = '{test}'", 24)
        for test in LAB_TESTS
    ),
    Feature(
        "gcs_total",
        "patient_assessments",
        "numerical_value",
        "assessment_category = 'gcs_total'",
        24,
    ),
    Feature(
        "rass",
        "patient_assessments",
        "numerical_value",
        "assessment_category = 'RASS'",
        24,
    ),
    Feature("device_category", "respiratory_support", "device_category"),
    Feature("fio2_set", "respiratory_support", "fio2_set"),
    Feature("position_category", "position", "position_category"),
)

# Per-table overrides of the default, recorded_dttm. Lab results become available at release, not at collection.
_AVAILABILITY_TIME_COLUMNS = {
    "labs": "lab_result_dttm",
    "medication_admin_continuous": "admin_dttm",
}

_AS_OF_KEYS = ("hadm_id", "_at")


def add_point_in_time_features(
    spine: DataFrame,
    tables: Mapping[str, DataFrame],
    features: Sequence[Feature] = FEATURES,
) -> DataFrame:
    """Add ``features`` and ``vasoactive_count`` (active drugs) for each ``hadm_id`` and ``as_of_dttm`` in ``spine``.

    ``tables`` maps output table names to DataFrames. Only rows available strictly before ``as_of_dttm`` are used, and
    null timestamps and values are ignored. Ties on timestamp resolve to the largest value.
    """

    def get_observations(table: str) -> DataFrame:
        table_features = [feature for feature in features if feature.table == table]
        values = [
            expr(f"if({feature.where}, {feature.value}, NULL)").alias(feature.name)
            for feature in table_features
        ]
        readings = _select_with_availability_time(tables[table], table, *values).dropna(
            "all", subset=[feature.name for feature in table_features]
        )
        return readings.groupBy(*_AS_OF_KEYS).agg(
            *(F.max(feature.name).alias(feature.name) for feature in table_features)
        )

    observation_dfs = [
        *map(get_observations, dict.fromkeys(feature.table for feature in features)),
        _vasoactive_count_deltas(tables),
    ]
    flagged_spine = spine.withColumns(
        {"_at": unix_micros("as_of_dttm"), "_asks": lit(True)}
    )
    # Checkpoint because scan reads its input twice. Spine rows sort first on ties, excluding same-time observations.
    checkpointed = run_concurrently(
        spine.sparkSession,
        checkpoint,
        observation_dfs,
        max_concurrent=len(observation_dfs),
    )
    merged = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        checkpointed,
        flagged_spine,
    )
    ttl_feature_names = [
        feature.name for feature in features if feature.max_hours is not None
    ]
    forward_filled = scan(
        merged,
        Timeline(["hadm_id"], col("_at"), ["_asks"], slice_width=7 * DAY),
        **{feature.name: forward_fill(feature.name) for feature in features},
        **{
            f"_{name}_at": running_max(when(isnotnull(name), col("_at")))
            for name in ttl_feature_names
        },
        vasoactive_count=running_sum("_change"),
    )

    def null_if_stale(feature: Feature) -> Column:
        if feature.max_hours is None:
            return col(feature.name)
        age = col("_at") - col(f"_{feature.name}_at")
        return when(age <= feature.max_hours * HOUR, col(feature.name)).alias(
            feature.name
        )

    vasoactive_count = (
        coalesce("vasoactive_count", lit(0)).cast("int").alias("vasoactive_count")
    )
    return forward_filled.filter("_asks").select(
        *spine.columns, *map(null_if_stale, features), vasoactive_count
    )


def icu_point_in_time_panel(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the latest vitals, labs, scores, respiratory support, position and vasoactive count per ICU hour.

    Values are as of the end of the hour. Vital signs expire after 4 hours, labs and scores after 24, and other features
    are forward-filled until they change. Observations from before the stay in the same hospitalization are included.
    """
    sources = Sources.of(spark, source).only(
        vitals=VITAL_SIGNS, labs=LAB_TESTS, respiratory=["device_name", "fio2_set"]
    )
    tables = {
        "vitals": vitals_table(sources),
        "labs": labs_table(sources),
        "patient_assessments": patient_assessments_table(
            sources, instruments=[gcs_rows, rass_rows]
        ),
        "respiratory_support": respiratory_support_table(sources),
        "position": position_table(sources),
        "medication_admin_continuous": medication_admin_continuous_table(sources),
    }
    return add_point_in_time_features(
        explode_icu_hours(build_stay_spans(sources)), tables
    )


def _select_with_availability_time(
    df: DataFrame, table: str, *columns: Column | str
) -> DataFrame:
    available_at = unix_micros(
        _AVAILABILITY_TIME_COLUMNS.get(table, "recorded_dttm")
    ).alias("_at")
    return df.select(
        expr("bigint(hospitalization_id) AS hadm_id"), available_at, *columns
    ).dropna(subset="_at")


def _vasoactive_count_deltas(
    tables: Mapping[str, DataFrame], table: str = "medication_admin_continuous"
) -> DataFrame:
    """Return changes in the active drug count over time. A drug is active while any of its latest doses is positive."""
    doses = _select_with_availability_time(
        tables[table].filter("med_group = 'vasoactives'"),
        table,
        "med_category",
        "med_dose",
    )
    states = checkpoint(
        doses.groupBy(*_AS_OF_KEYS, "med_category").agg(
            expr("max(if(med_dose > 0, 1, 0)) AS runs")
        )
    )
    timeline = Timeline(["hadm_id", "med_category"], col("_at"), slice_width=7 * DAY)
    with_previous_state = scan(
        states, timeline, ran=forward_fill("runs", exclusive=True)
    )
    return with_previous_state.selectExpr(
        *_AS_OF_KEYS, "runs - coalesce(ran, 0) AS _change"
    ).filter("_change <> 0")
