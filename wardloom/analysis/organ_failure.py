"""The Sequential Organ Failure Assessment (SOFA; Vincent et al., Intensive Care Medicine 22, 1996).

Each of six organ systems is scored 0 to 4 from its worst finding of the day. Findings are scored independently, so
a system's daily score is a simple max aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from wardloom.analysis.doses import WEIGHT_COLUMN, standardize_doses, with_weight
from wardloom.analysis.fluids import compute_daily_output
from wardloom.analysis.icu_days import explode_icu_days, build_stay_spans
from wardloom.analysis.infusions import build_infusion_periods
from wardloom.analysis.ventilation import compute_pf_ratio
from wardloom.concurrency import run_concurrently
from wardloom.functions.clock import DAY
from wardloom.functions.columns import sql_in_list
from wardloom.operators.intervals import Intervals, join_overlapping_intervals
from wardloom.operators.small import create_local_dataframe
from wardloom.operators.timeline import join_as_of
from wardloom.scores.gcs import gcs_rows
from wardloom.scratch import checkpoint
from wardloom.sources.catalog import DOSE_TIERS_TABLE, get_schema_ddl
from wardloom.sources.reader import Sources
from wardloom.tables.assessments import patient_assessments_table
from wardloom.tables.labs import RESULT_DEDUP_KEYS, labs_table
from wardloom.tables.medications import medication_admin_continuous_table
from wardloom.tables.respiratory import respiratory_support_table
from wardloom.tables.vitals import vitals_table

ORGAN_SYSTEMS = (
    "respiration",
    "coagulation",
    "liver",
    "cardiovascular",
    "nervous_system",
    "renal",
)

# SOFA thresholds. A finding scores one point for each threshold it crosses.
OXYGENATION_THRESHOLDS = (400, 300, 200, 100)
PLATELET_THRESHOLDS = (150, 100, 50, 20)
BILIRUBIN_THRESHOLDS = (1.2, 2.0, 6.0, 12.0)
MAP_THRESHOLDS = (70,)
GCS_THRESHOLDS = (15, 13, 10, 6)
CREATININE_THRESHOLDS = (1.2, 2.0, 3.5, 5.0)

# Renal points for a full day's urine output below each threshold, in millilitres.
URINE_POINTS_BY_THRESHOLD = {200: 4, 500: 3}

# A respiration score above 2 requires one of these devices.
VENTILATORY_SUPPORT_DEVICES = ("IMV", "NIPPV", "CPAP")

# Default SOFA tiers in the dose tiers schema. Line numbers are negative so that the pharmacy's rows override them.
PUBLISHED_TIERS = (
    (-4, "dobutamine", "mcg/kg/min", 2, None, None),
    (-3, "dopamine", "mcg/kg/min", 2, 5.0, 15.0),
    (-2, "epinephrine", "mcg/kg/min", 3, None, 0.1),
    (-1, "norepinephrine", "mcg/kg/min", 3, None, 0.1),
)
OTHER_VASOACTIVE_POINTS = 2

_RESPIRATORY_COLUMNS = (
    "hospitalization_id",
    "recorded_dttm",
    "device_category",
    "fio2_set",
)
_DAY_KEYS = ["stay_id", "icu_day"]


def build_scoring_days(sources: Sources) -> DataFrame:
    """Return one row per stay and ICU day with ``start_dttm``, ``end_dttm`` and, for full days, ``urine_ml``.

    The last day of a closed stay is truncated at the stay's end. An open stay has whole days through its last event.
    """
    spans = build_stay_spans(sources)
    days = explode_icu_days(spans)
    if "outputevents" in sources:
        days = days.join(compute_daily_output(sources, spans), _DAY_KEYS, "left")
    else:
        days = days.withColumn("urine_ml", lit(None).cast("double"))
    return days.selectExpr(
        "stay_id",
        "string(hadm_id) AS hospitalization_id",
        "icu_day",
        "day_start_dttm AS start_dttm",
        f"timestamp_micros(least(entered + icu_day * {DAY}, if(is_open, NULL, ended))) AS end_dttm",
        "if(full_day, urine_ml, NULL) AS urine_ml",
    )


def score_organ_failure(
    days: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    assessments: DataFrame,
    respiratory_support: DataFrame,
    infusions: DataFrame,
    dose_tiers: DataFrame,
) -> DataFrame:
    """Add per-system scores, their total and the number of systems assessed to :func:`build_scoring_days` output.

    A system with no finding that day has a null score and adds 0 to the total. Non-positive values are ignored as
    charting errors. ``infusions`` is the output of :func:`build_infusion_periods`. Each infusion counts on every day it
    overlaps and is scored by its dose tier after conversion to the drug's standard unit. A dose that cannot be
    converted gets the drug's base points and sets ``has_unconverted_dose``, since the cardiovascular score may then be
    underestimated.
    """
    findings = [
        _score_respiration(labs, respiratory_support),
        _score_labs(labs),
        _score_map(vitals),
        _score_gcs(assessments),
        _score_vasoactives(
            standardize_doses(with_weight(infusions, vitals), dose_tiers)
        ),
    ]
    overlaps = join_overlapping_intervals(
        Intervals(
            checkpoint(reduce(DataFrame.unionByName, findings)),
            col("first_micro"),
            col("last_micro"),
        ),
        Intervals(days, unix_micros("start_dttm"), unix_micros("end_dttm") - 1),
        ["hospitalization_id"],
        cell=DAY,
    )
    score_columns = [f"{system}_score" for system in ORGAN_SYSTEMS]
    max_scores = overlaps.groupBy(*_DAY_KEYS).agg(
        *[
            expr(f"max(if(system = '{system}', points, NULL)) AS {system}_score")
            for system in ORGAN_SYSTEMS
        ],
        bool_or("unconverted").alias("unconverted"),
    )
    urine_points = [
        expr(f"int(urine_ml < {volume}) * {points}")
        for volume, points in URINE_POINTS_BY_THRESHOLD.items()
    ]
    return (
        days.join(max_scores, _DAY_KEYS, "left")
        .withColumn("renal_score", greatest("renal_score", *urine_points))
        .selectExpr(
            *days.drop("urine_ml").columns,
            *score_columns,
            " + ".join(f"coalesce({score}, 0)" for score in score_columns)
            + " AS total_score",
            " + ".join(f"int({score} IS NOT NULL)" for score in score_columns)
            + " AS systems_assessed",
            "unconverted IS TRUE AS has_unconverted_dose",
        )
    )


def daily_organ_failure_score(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the six organ system scores and their total for each day of each ICU stay, including open stays.

    Urine volumes and the pharmacy's dose tiers are used when available. Ambiguous times at the autumn DST transition
    resolve to daylight time, so no finding is dropped.
    """
    sources = Sources.of(spark, source)
    sources = sources.with_clock(sources.clock.resolving_repeated_hour()).only(
        vitals=["map", WEIGHT_COLUMN],
        labs=["po2_arterial", "platelet_count", "bilirubin_total", "creatinine"],
        respiratory=["device_name", "fio2_set"],
    )
    tiers = create_local_dataframe(
        spark, PUBLISHED_TIERS, get_schema_ddl(DOSE_TIERS_TABLE)
    )
    if DOSE_TIERS_TABLE in sources:
        tiers = tiers.unionByName(sources[DOSE_TIERS_TABLE])
    builders = {
        "assessments": lambda: patient_assessments_table(
            sources, instruments=[gcs_rows]
        ),
        "infusions": lambda: build_infusion_periods(
            medication_admin_continuous_table(sources)
        ),
        # Checkpoint these inputs because each is read more than once.
        "days": lambda: checkpoint(build_scoring_days(sources)),
        "vitals": lambda: checkpoint(
            vitals_table(sources).drop("vital_name", "meas_site_name")
        ),
        "labs": lambda: checkpoint(
            labs_table(sources).select("hospitalization_id", *RESULT_DEDUP_KEYS)
        ),
        "respiratory_support": lambda: checkpoint(
            respiratory_support_table(sources).select(*_RESPIRATORY_COLUMNS)
        ),
    }
    inputs = run_concurrently(
        spark,
        lambda name: (name, builders[name]()),
        builders,
        max_concurrent=len(builders),
    )
    return score_organ_failure(**dict(inputs), dose_tiers=tiers)


def _score_respiration(labs: DataFrame, respiratory_support: DataFrame) -> DataFrame:
    """Score each P/F ratio using the latest device charted in the 24 hours before sample collection."""
    ratios = compute_pf_ratio(labs, respiratory_support).filter("ratio > 0")
    devices = (
        respiratory_support.filter(
            "device_category IS NOT NULL AND recorded_dttm IS NOT NULL"
        )
        .groupBy("hospitalization_id", "recorded_dttm")
        .agg(
            expr(
                f"bool_or(device_category IN {sql_in_list(VENTILATORY_SUPPORT_DEVICES)}) AS supported"
            )
        )
    )
    collected_at = unix_micros("lab_collect_dttm")
    recorded_at = unix_micros("recorded_dttm")
    with_device = join_as_of(
        ratios, devices, ["hospitalization_id"], collected_at, recorded_at, within=DAY
    )
    points = least(
        _threshold_points("ratio", "<", OXYGENATION_THRESHOLDS),
        expr("if(supported, 4, 2)"),
    )
    return _to_findings(with_device, lit("respiration"), points, "lab_collect_dttm")


def _score_labs(labs: DataFrame) -> DataFrame:
    scoring_rules = {
        "platelet_count": (
            "coagulation",
            _threshold_points("lab_value_numeric", "<", PLATELET_THRESHOLDS),
        ),
        "bilirubin_total": (
            "liver",
            _threshold_points("lab_value_numeric", ">=", BILIRUBIN_THRESHOLDS),
        ),
        "creatinine": (
            "renal",
            _threshold_points("lab_value_numeric", ">=", CREATININE_THRESHOLDS),
        ),
    }
    category = col("lab_category")
    return _to_findings(
        labs.filter(category.isin(*scoring_rules)).filter("lab_value_numeric > 0"),
        coalesce(
            *[
                when(category == name, system)
                for name, (system, _) in scoring_rules.items()
            ]
        ),
        coalesce(
            *[
                when(category == name, points)
                for name, (_, points) in scoring_rules.items()
            ]
        ),
        "lab_collect_dttm",
    )


def _score_map(vitals: DataFrame) -> DataFrame:
    pressures = vitals.filter("vital_category = 'map' AND vital_value > 0")
    points = _threshold_points("vital_value", "<", MAP_THRESHOLDS)
    return _to_findings(pressures, lit("cardiovascular"), points, "recorded_dttm")


def _score_gcs(assessments: DataFrame) -> DataFrame:
    totals = assessments.filter(
        "assessment_category = 'gcs_total' AND numerical_value > 0"
    )
    points = _threshold_points("numerical_value", "<", GCS_THRESHOLDS)
    return _to_findings(totals, lit("nervous_system"), points, "recorded_dttm")


def _score_vasoactives(doses: DataFrame) -> DataFrame:
    points = coalesce("tier_points", lit(OTHER_VASOACTIVE_POINTS))
    return _to_findings(
        doses,
        lit("cardiovascular"),
        points,
        "admin_dttm",
        "until_dttm",
        unconverted="status <> 'ok'",
    )


def _threshold_points(
    value: str, comparison: str, thresholds: Sequence[float]
) -> Column:
    return expr(
        " + ".join(
            [
                "0",
                *(
                    f"int({value} {comparison} {threshold}D)"
                    for threshold in thresholds
                ),
            ]
        )
    )


def _to_findings(
    df: DataFrame,
    system: Column,
    points: Column,
    at: str,
    until: str | None = None,
    unconverted: str = "false",
) -> DataFrame:
    """Project scored rows to a common schema. A finding covers the instant ``at`` or the interval ``[at, until)``."""
    first_micro = unix_micros(at)
    last_micro = greatest(first_micro, unix_micros(until) - 1) if until else first_micro
    return df.select(
        "hospitalization_id",
        system.alias("system"),
        points.alias("points"),
        first_micro.alias("first_micro"),
        last_micro.alias("last_micro"),
        expr(unconverted).alias("unconverted"),
    )
