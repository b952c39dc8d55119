"""Analyses of the respiratory support table: forward-filled settings, ventilation episodes and oxygenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    try_divide,
    unix_micros,
)

from wardloom.functions.clock import HOUR, wall_micros
from wardloom.operators.histograms import equal_width_bins
from wardloom.operators.reshape import unpivot_long
from wardloom.operators.timeline import (
    Timeline,
    join_as_of,
    forward_fill,
    with_last_value_within,
    running_max,
    running_sum,
    scan,
)
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources
from wardloom.tables.labs import labs_table
from wardloom.tables.respiratory import (
    build_respiratory_snapshots,
    respiratory_support_table,
)
from wardloom.tables.schemas import RESPIRATORY_SETTING_COLUMNS

INVASIVE_VENTILATION = "IMV"
FORWARD_FILL_SETTINGS = (
    "mode_category",
    "fio2_set",
    "lpm_set",
    "peep_set",
    "tidal_volume_set",
)
HISTOGRAM_SETTINGS = tuple(
    name for name in RESPIRATORY_SETTING_COLUMNS if name != "mean_airway_pressure_obs"
)


def forward_fill_settings(
    snapshots: DataFrame, settings: Sequence[str] = FORWARD_FILL_SETTINGS
) -> DataFrame:
    """Forward-fill the device and settings within each hospitalization.

    A device change starts a new segment. Settings are never filled across segment boundaries,
    because they apply only to the device they were charted for.
    """
    timeline = Timeline(["hadm_id"], wall_micros("event_time"))
    with_previous_device = scan(
        checkpoint(
            snapshots.select("hadm_id", "event_time", "device_category", *settings)
        ),
        timeline,
        device_before=forward_fill("device_category", exclusive=True),
        has_past=running_max(lit(True), exclusive=True),
    )
    with_segment_flag = with_previous_device.selectExpr(
        "hadm_id",
        "event_time",
        "coalesce(device_category, device_before) AS device_category",
        "has_past IS TRUE AND device_category IS NOT NULL AND NOT device_category <=> device_before AS new_segment",
        *settings,
    )
    # Wrap values in a struct so that a null on a segment's first row resets the fill instead of being skipped.
    fill_exprs = {
        name: forward_fill(
            expr(f"if(new_segment OR {name} IS NOT NULL, struct({name}), NULL)")
        )
        for name in settings
    }
    filled = scan(
        checkpoint(with_segment_flag),
        timeline,
        changes=running_sum(expr("int(new_segment)")),
        **fill_exprs,
    )
    setting_cols = [f"{name}.{name}" for name in settings]
    return filled.selectExpr(
        "hadm_id",
        "event_time",
        "changes + 1 AS segment_no",
        "device_category",
        *setting_cols,
    )


def fill_respiratory_settings(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Forward-fill the device, mode and main settings for every respiratory snapshot."""
    return forward_fill_settings(build_respiratory_snapshots(Sources.of(spark, source)))


def find_ventilation_episodes(
    respiratory_support: DataFrame, max_gap: int = 24 * HOUR
) -> DataFrame:
    """Sessionize invasive ventilation into episodes, ending each at a device change or a gap over ``max_gap``."""
    status_by_timestamp = (
        respiratory_support.filter(
            "recorded_dttm IS NOT NULL AND device_category IS NOT NULL"
        )
        .groupBy("hospitalization_id", "recorded_dttm")
        .agg(
            expr(f"bool_or(device_category = '{INVASIVE_VENTILATION}') AS ventilated"),
            expr("bool_or(tracheostomy) AS tracheostomy"),
        )
    )
    timeline = Timeline(["hospitalization_id"], unix_micros("recorded_dttm"))
    ventilated = with_last_value_within(
        status_by_timestamp, timeline, "continues", col("ventilated"), within=max_gap
    ).filter("ventilated")
    with_episode_no = scan(
        checkpoint(ventilated),
        timeline,
        episode_no=running_sum(expr("int(continues IS NOT TRUE)")),
    )
    start = F.min("recorded_dttm")
    end = F.max("recorded_dttm")
    return with_episode_no.groupBy("hospitalization_id", "episode_no").agg(
        start.alias("start_dttm"),
        end.alias("end_dttm"),
        ((unix_micros(end) - unix_micros(start)) / HOUR).alias("hours"),
        count("*").alias("instant_count"),
        bool_or("tracheostomy").alias("tracheostomy"),
    )


def ventilation_episodes(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return the invasive ventilation episodes of each hospitalization, with their durations."""
    sources = Sources.of(spark, source).only(
        respiratory=["device_name", "tracheostomy"]
    )
    return find_ventilation_episodes(respiratory_support_table(sources))


def compute_pf_ratio(
    labs: DataFrame, respiratory_support: DataFrame, max_age: int = 4 * HOUR
) -> DataFrame:
    """As-of join each PaO2 result to the latest FiO2 setting at collection time and compute the P/F ``ratio``."""
    po2_results = labs.filter(
        "lab_category = 'po2_arterial' AND lab_collect_dttm IS NOT NULL AND lab_value_numeric IS NOT NULL"
    ).selectExpr(
        "hospitalization_id",
        "lab_collect_dttm",
        "lab_result_dttm",
        "lab_value_numeric AS po2",
    )
    fio2_settings = (
        respiratory_support.filter("fio2_set IS NOT NULL AND recorded_dttm IS NOT NULL")
        .groupBy("hospitalization_id", col("recorded_dttm").alias("fio2_dttm"))
        .agg(F.max("fio2_set").alias("fio2_set"))
    )
    collect_time = unix_micros("lab_collect_dttm")
    fio2_time = unix_micros("fio2_dttm")
    joined = join_as_of(
        po2_results,
        fio2_settings,
        ["hospitalization_id"],
        collect_time,
        fio2_time,
        within=max_age,
    )
    return joined.withColumn("ratio", try_divide("po2", "fio2_set"))


def oxygenation_ratio(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Compute the P/F ratio for each PaO2 result, using the FiO2 in effect at collection time."""
    sources = Sources.of(spark, source).only(
        labs=["po2_arterial"], respiratory=["fio2_set"]
    )
    return compute_pf_ratio(labs_table(sources), respiratory_support_table(sources))


def bin_settings(respiratory_support: DataFrame, num_bins: int = 20) -> DataFrame:
    """Count each setting's values in equal-width bins, per device and ventilator mode."""
    snapshots = respiratory_support.filter("device_category IS NOT NULL")
    values = unpivot_long(
        snapshots,
        ["device_category", "mode_category"],
        HISTOGRAM_SETTINGS,
        "variable",
        "value",
    )
    return equal_width_bins(
        values, ["device_category", "mode_category", "variable"], "value", num_bins
    )


def ventilator_setting_histograms(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Compute a histogram of each respiratory setting per device and mode, using 20 equal-width bins."""
    return bin_settings(respiratory_support_table(Sources.of(spark, source)))
