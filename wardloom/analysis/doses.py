"""Convert continuous doses to the pharmacy's standard unit for each drug and assign dose tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    unix_micros,
    when,
)

from wardloom.functions.text import recode
from wardloom.operators.duplicates import keep_first
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.lookup import build_lookup
from wardloom.operators.timeline import Timeline, forward_fill, scan
from wardloom.scratch import checkpoint
from wardloom.sources.catalog import DOSE_TIERS_TABLE
from wardloom.sources.reader import Sources
from wardloom.tables.medications import medication_admin_continuous_table
from wardloom.tables.vitals import vitals_table

WEIGHT_COLUMN = "weight_kg"

_DOSE_UNIT_PATTERN = r"\A *(mcg|mg|g|units|ml)(/kg|)/(min|h) *\z"
_MICROGRAMS_PER_UNIT = {"mcg": 1.0, "mg": 1e3, "g": 1e6}
_MINUTES_PER_UNIT = {"min": 1.0, "h": 60.0}

# Prevents floating-point error from pushing a converted dose above a threshold that it equals.
_TIER_TOLERANCE = 1e-9

_DOSE_COLUMNS = (
    "hospitalization_id",
    "admin_dttm",
    "med_category",
    "med_dose",
    "med_dose_unit",
)


def with_weight(doses: DataFrame, vitals: DataFrame) -> DataFrame:
    """Add ``weight_kg``: the hospitalization's latest positive weight as of ``admin_dttm``, falling back to its first.

    Ties on timestamp resolve to the largest weight. Doses with a null ``admin_dttm`` get a null weight.
    """
    key = "hospitalization_id"
    weights = checkpoint(
        vitals.filter(
            f"vital_category = '{WEIGHT_COLUMN}' AND vital_value > 0 AND recorded_dttm IS NOT NULL"
        )
        .groupBy(key, col("recorded_dttm").alias("admin_dttm"))
        .agg(F.max("vital_value").alias("weighed"))
    )
    # is_dose is the tiebreaker: weights (false) sort before doses (true) with the same timestamp.
    merged = checkpoint(doses).withColumn("is_dose", lit(True))
    merged = merged.unionByName(
        weights.withColumn("is_dose", lit(False)), allowMissingColumns=True
    )
    timeline = Timeline([key], coalesce(unix_micros("admin_dttm"), lit(0)), ["is_dose"])
    forward_filled = scan(merged, timeline, last_weight=forward_fill("weighed")).filter(
        "is_dose"
    )
    first_weights = weights.groupBy(key).agg(
        min_by("weighed", "admin_dttm").alias("first_weight")
    )
    return join_group_aggregates(
        forward_filled, first_weights, [key], "left"
    ).selectExpr(
        *doses.columns,
        f"if(admin_dttm IS NULL, NULL, coalesce(last_weight, first_weight)) AS {WEIGHT_COLUMN}",
    )


def standardize_doses(doses: DataFrame, dose_tiers: DataFrame) -> DataFrame:
    """Add ``standard_unit``, ``standard_dose``, ``status`` and ``tier_points`` to doses with a ``weight_kg`` column.

    ``status`` is ok, or the reason conversion failed: no_dose, no_standard, bad_unit or no_weight. A positive dose that
    cannot be converted still gets its drug's base points. If ``dose_tiers`` repeats a drug, the last line is used.
    """
    tier_lookup = build_lookup(
        keep_first(dose_tiers, ["med_category"], [-col("line_no")]), "med_category"
    )
    tier_columns = {name: name for name in ("base_points", "three_above", "four_above")}
    enriched = tier_lookup.attach(
        doses, "med_category", standard_unit="dose_unit", **tier_columns
    ).withColumns(
        {"given": _parse_unit("med_dose_unit"), "wanted": _parse_unit("standard_unit")}
    )
    status_sql = f"""
        CASE
            WHEN med_dose IS NULL THEN 'no_dose'
            WHEN standard_unit IS NULL THEN 'no_standard'
            WHEN (given.measures = wanted.measures) IS NOT TRUE THEN 'bad_unit'
            WHEN given.per_kg <> wanted.per_kg AND {WEIGHT_COLUMN} IS NULL THEN 'no_weight'
            ELSE 'ok'
        END
    """
    rescaled_sql = (
        "med_dose * given.size / wanted.size * wanted.minutes / given.minutes"
    )
    converted_sql = f"""
        CASE
            WHEN given = wanted THEN med_dose
            WHEN given.per_kg = wanted.per_kg THEN {rescaled_sql}
            WHEN given.per_kg THEN {rescaled_sql} * {WEIGHT_COLUMN}
            ELSE {rescaled_sql} / {WEIGHT_COLUMN}
        END
    """
    points_sql = f"""
        CASE
            WHEN standard_dose - four_above > {_TIER_TOLERANCE} THEN 4
            WHEN standard_dose - three_above > {_TIER_TOLERANCE} THEN 3
            ELSE int(base_points)
        END
    """
    return (
        enriched.withColumn("status", expr(status_sql))
        .withColumn("standard_dose", expr(f"if(status = 'ok', {converted_sql}, NULL)"))
        .withColumn("tier_points", expr(f"if(med_dose > 0, {points_sql}, NULL)"))
        .select(
            *doses.columns, "standard_unit", "standard_dose", "status", "tier_points"
        )
    )


def standardize_medication_doses(
    spark: SparkSession, source: str | Sources
) -> DataFrame:
    """Return each continuous dose in its drug's standard unit with its tier, or the reason conversion failed."""
    sources = Sources.of(spark, source).only(vitals=[WEIGHT_COLUMN])
    doses = medication_admin_continuous_table(sources).select(*_DOSE_COLUMNS)
    return standardize_doses(
        with_weight(doses, vitals_table(sources)), sources[DOSE_TIERS_TABLE]
    )


def _parse_unit(unit_col: str) -> Column:
    """Parse a dose unit into ``measures`` (dimension), ``size`` (scale factor), ``per_kg`` and ``minutes`` (period)."""
    amount, per_kg, period = (
        regexp_extract(lower(unit_col), _DOSE_UNIT_PATTERN, group)
        for group in (1, 2, 3)
    )
    return struct(
        when(amount.isin(*_MICROGRAMS_PER_UNIT), "mass")
        .when(amount != "", amount)
        .alias("measures"),
        coalesce(recode(amount, _MICROGRAMS_PER_UNIT), lit(1.0)).alias("size"),
        (per_kg != "").alias("per_kg"),
        recode(period, _MINUTES_PER_UNIT).alias("minutes"),
    )
