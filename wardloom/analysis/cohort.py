"""Study cohort of ICU stays with features from the first 24 hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from wardloom.functions.clock import DAY
from wardloom.operators.intervals import Intervals, Points, join_points_to_intervals
from wardloom.sources.reader import Sources
from wardloom.tables.hospitalization import admissions_with_age
from wardloom.tables.labs import labs_table
from wardloom.tables.vitals import vitals_table

MEDIAN_VITALS = ("heart_rate", "respiratory_rate", "map", "spo2", "temp_c")

# Maps each lab category to the aggregate function that selects its clinically worst value.
WORST_LAB_AGGREGATES = {"lactate": "max", "creatinine": "max", "platelet_count": "min"}

VITAL_FEATURES = tuple(f"{vital}_median" for vital in MEDIAN_VITALS)
LAB_FEATURES = tuple(
    f"{category}_{agg_func}" for category, agg_func in WORST_LAB_AGGREGATES.items()
)


def build_first_day_cohort(sources: Sources) -> DataFrame:
    """Build one row per ICU stay with age, in-hospital mortality, and first-day median vitals and worst labs.

    The window covers 24 hours from the start of the stay, even if the stay is shorter. It includes any values
    recorded for the hospitalization in that period.
    """
    sources = sources.only(vitals=MEDIAN_VITALS, labs=tuple(WORST_LAB_AGGREGATES))
    stays_df = sources["icustays"]
    stay_starts_df = stays_df.select(
        "stay_id",
        expr("string(hadm_id) AS hospitalization_id"),
        unix_micros(sources.clock.to_utc("intime")).alias("day_start"),
    )
    first_day_intervals = Intervals(
        stay_starts_df, col("day_start"), col("day_start") + (DAY - 1)
    )

    def join_to_first_day(df: DataFrame, timestamp_col: str) -> DataFrame:
        return join_points_to_intervals(
            Points(df, unix_micros(timestamp_col)),
            first_day_intervals,
            ["hospitalization_id"],
            cell=DAY,
        )

    # Each median covers only one day's distinct readings of one vital sign, so the built-in median fits in memory.
    median_exprs = [
        expr(
            f"median(if(vital_category = '{vital}', vital_value, NULL)) AS {vital}_median"
        )
        for vital in MEDIAN_VITALS
    ]
    vital_features_df = (
        join_to_first_day(vitals_table(sources), "recorded_dttm")
        .groupBy("stay_id")
        .agg(*median_exprs)
    )
    worst_lab_exprs = [
        expr(
            f"{agg_func}(if(lab_category = '{category}', lab_value_numeric, NULL)) AS {category}_{agg_func}"
        )
        for category, agg_func in WORST_LAB_AGGREGATES.items()
    ]
    lab_features_df = (
        join_to_first_day(labs_table(sources), "lab_collect_dttm")
        .groupBy("stay_id")
        .agg(*worst_lab_exprs)
    )
    outcomes_df = admissions_with_age(sources).selectExpr(
        "hadm_id", "age_at_admission AS age", "deathtime IS NOT NULL AS died"
    )
    return (
        stays_df.join(outcomes_df, "hadm_id", "left")
        .join(vital_features_df, "stay_id", "left")
        .join(lab_features_df, "stay_id", "left")
        .select(
            "stay_id",
            "hadm_id",
            "subject_id",
            "age",
            "died",
            *VITAL_FEATURES,
            *LAB_FEATURES,
        )
    )


def icu_first_day_features(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return one row per ICU stay with age, outcome, and vitals and labs from the first 24 hours."""
    return build_first_day_cohort(Sources.of(spark, source))
