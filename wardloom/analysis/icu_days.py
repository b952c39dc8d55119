"""Split ICU stays into hourly and 24-hour periods for time-based analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod, unix_micros

from wardloom.functions.clock import DAY, HOUR
from wardloom.operators.lookup import build_lookup
from wardloom.operators.reshape import repeat_rows
from wardloom.scratch import checkpoint
from wardloom.sources.reader import Sources


def build_stay_spans(sources: Sources) -> DataFrame:
    """Return each stay's IDs, ``entered`` and ``ended`` in epoch microseconds, and ``days`` and ``hours`` counts.

    Stays without a start time are dropped. A stay whose end is null or before its start is flagged ``is_open``. It ends
    at its last chart or output event, if any, and its days and hours include that event. Every stay has at least one
    day and one hour. Ambiguous times at the autumn DST transition resolve to daylight time, so no stay is dropped.
    """
    clock = sources.clock.resolving_repeated_hour()
    stays = (
        sources["icustays"]
        .filter("intime IS NOT NULL")
        .select(
            "stay_id",
            "hadm_id",
            unix_micros(clock.to_utc("intime")).alias("entered"),
            unix_micros(clock.to_utc("outtime")).alias("exited"),
        )
    )
    is_closed = "(exited >= entered) IS TRUE"
    open_stays = build_lookup(
        stays.filter(f"NOT {is_closed}").select("stay_id"), "stay_id"
    )
    events = sources["chartevents"].select("stay_id", "charttime")
    if "outputevents" in sources:
        events = events.union(sources["outputevents"].select("stay_id", "charttime"))
    last_events = (
        open_stays.restrict(events, "stay_id")
        .groupBy("stay_id")
        .agg(F.max("charttime").alias("charttime"))
        .select("stay_id", unix_micros(clock.to_utc("charttime")).alias("last_event"))
    )
    spans = stays.join(last_events, "stay_id", "left").select(
        "stay_id",
        "hadm_id",
        "entered",
        expr(f"if({is_closed}, exited, last_event) AS ended"),
        expr(f"if({is_closed}, exited - 1, last_event) AS last_moment"),
        expr(f"NOT {is_closed} AS is_open"),
    )
    last_micros = greatest("last_moment", "entered")
    return checkpoint(
        spans.withColumns(
            {
                "days": icu_day_number(last_micros),
                "hours": _period_number(last_micros, HOUR),
            }
        ).drop("last_moment")
    )


def icu_day_number(micros: Column) -> Column:
    """Return the 1-based ICU day containing a timestamp, or 0 or less if it is before ``entered``."""
    return _period_number(micros, DAY)


def explode_icu_days(spans: DataFrame) -> DataFrame:
    """Explode :func:`build_stay_spans` output to one row per ``icu_day``, with its start and a ``full_day`` flag."""
    return repeat_rows(spans, col("days"), number_as="icu_day").selectExpr(
        "*",
        f"timestamp_micros(entered + (icu_day - 1) * {DAY}) AS day_start_dttm",
        f"(ended >= entered + icu_day * {DAY}) IS TRUE AS full_day",
    )


def explode_icu_hours(spans: DataFrame) -> DataFrame:
    """Explode :func:`build_stay_spans` IDs to one row per ``icu_hour``, with the hour's end as ``as_of_dttm``."""
    return repeat_rows(spans, col("hours"), number_as="icu_hour").selectExpr(
        "stay_id",
        "hadm_id",
        "icu_hour",
        f"timestamp_micros(entered + icu_hour * {HOUR}) AS as_of_dttm",
    )


def _period_number(micros: Column, period_micros: int) -> Column:
    elapsed = micros - col("entered")
    return ((elapsed - pmod(elapsed, lit(period_micros))) / period_micros + 1).cast(
        "int"
    )
