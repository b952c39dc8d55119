"""Fluid intake, output and balance per day of an ICU stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from wardloom.analysis.icu_days import (
    icu_day_number,
    explode_icu_days,
    build_stay_spans,
)
from wardloom.functions.clock import DAY
from wardloom.sources.events import read_all_routed_events
from wardloom.sources.reader import Sources

URINE_ITEM = 360001

_DAY_KEYS = ["stay_id", "icu_day"]


def compute_daily_intake(sources: Sources, spans: DataFrame) -> DataFrame:
    """Sum ``intake_ml`` for each ICU day with intake. Amounts with a duration are prorated over their interval."""
    clock = sources.clock.resolving_repeated_hour()
    start = unix_micros(clock.to_utc("starttime"))
    intervals = (
        _read_volume_events(sources, "inputevents", "amount", "amountuom")
        .select(
            "stay_id",
            "amount",
            start.alias("start"),
            unix_micros(clock.to_utc("endtime")).alias("end"),
        )
        .withColumn("end", expr("greatest(end, start + 1)"))
        .join(spans, "stay_id")
    )
    first_day = greatest(icu_day_number(col("start")), lit(1))
    last_day = least(icu_day_number(col("end") - 1), "days")
    overlap_sql = f"least(end, entered + icu_day * {DAY}) - greatest(start, entered + (icu_day - 1) * {DAY})"
    return (
        intervals.withColumn(
            "icu_day",
            explode(when(first_day <= last_day, sequence(first_day, last_day))),
        )
        .groupBy(*_DAY_KEYS)
        .agg(expr(f"sum(amount * (({overlap_sql}) / (end - start))) AS intake_ml"))
    )


def compute_daily_output(sources: Sources, spans: DataFrame) -> DataFrame:
    """Sum ``output_ml`` and its ``urine_ml`` subtotal for each ICU day with output."""
    charted_at = unix_micros(
        sources.clock.resolving_repeated_hour().to_utc("charttime")
    )
    return (
        _read_volume_events(sources, "outputevents", "value", "valueuom")
        .join(spans.select("stay_id", "entered"), "stay_id")
        .groupBy("stay_id", icu_day_number(charted_at).alias("icu_day"))
        .agg(
            F.sum("value").alias("output_ml"),
            expr(f"sum(value) FILTER (WHERE itemid = {URINE_ITEM}) AS urine_ml"),
        )
    )


def daily_fluid_balance(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Return fluid intake, output, urine and net balance for each day of each ICU stay, including open stays."""
    sources = Sources.of(spark, source)
    spans = build_stay_spans(sources)
    return (
        explode_icu_days(spans)
        .join(compute_daily_intake(sources, spans), _DAY_KEYS, "left")
        .join(compute_daily_output(sources, spans), _DAY_KEYS, "left")
        .selectExpr(
            "stay_id",
            "hadm_id",
            "icu_day",
            "day_start_dttm",
            "full_day",
            "intake_ml",
            "output_ml",
            "urine_ml",
            "round(coalesce(intake_ml, 0) - coalesce(output_ml, 0), 9) AS balance_ml",
        )
    )


def _read_volume_events(
    sources: Sources, table: str, number: str, unit_col: str
) -> DataFrame:
    """Read routed events with a non-negative volume in millilitres, deduplicated ignoring ``storetime``."""
    events = read_all_routed_events(sources, table).filter(
        f"{number} >= 0 AND {unit_col} IN ('mL', 'ml', 'ML', 'Ml')"
    )
    return events.drop("storetime").distinct()
