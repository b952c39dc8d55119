"""Single-pass approximate aggregates over full event tables, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from wardloom.operators.frequent import find_heavy_hitters
from wardloom.sources.reader import Sources

# The sketch retains 2 ** 14 hashes: counts are exact up to that many ids, with a 0.8% standard error above that.
_REACH_SKETCH_BITS = 14


def approx_item_quantiles(
    spark: SparkSession, source: str | Sources, accuracy: int = 4_000
) -> DataFrame:
    """Estimate each chart item's median and 0.5% and 99.5% quantiles, with relative rank error ``1 / accuracy``."""
    numeric_events = Sources.of(spark, source)["chartevents"].filter(
        "valuenum IS NOT NULL"
    )
    quantiles_df = numeric_events.groupBy("itemid").agg(
        count("*").alias("value_count"),
        percentile_approx("valuenum", [0.005, 0.5, 0.995], accuracy).alias("q"),
    )
    return quantiles_df.selectExpr(
        "itemid", "value_count", "q[0] AS q005", "q[1] AS q500", "q[2] AS q995"
    )


def approx_item_reach(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Estimate the number of distinct patients and hospitalizations for each chart and lab item."""
    sources = Sources.of(spark, source)

    def select_ids(table: str) -> DataFrame:
        return sources[table].select(
            lit(table).alias("source_table"), "itemid", "subject_id", "hadm_id"
        )

    def estimate_distinct_count(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _REACH_SKETCH_BITS))

    return (
        select_ids("chartevents")
        .unionByName(select_ids("labevents"))
        .groupBy("source_table", "itemid")
        .agg(
            count("*").alias("event_count"),
            estimate_distinct_count("subject_id").alias("patients_estimate"),
            estimate_distinct_count("hadm_id").alias("hospitalizations_estimate"),
        )
    )


def approx_frequent_chart_texts(
    spark: SparkSession, source: str | Sources, support: float = 0.002
) -> DataFrame:
    """Find the (item, text) pairs that make up at least ``support`` of all charted text, with estimated counts."""
    text_events = Sources.of(spark, source)["chartevents"].filter(
        "valuenum IS NULL AND value <> ''"
    )
    heavy_hitters = find_heavy_hitters(
        text_events.selectExpr("concat(string(itemid), ':', value) AS pair"),
        "pair",
        support,
    )
    return heavy_hitters.selectExpr(
        "bigint(substring_index(pair, ':', 1)) AS itemid",
        "substring(pair, instr(pair, ':') + 1) AS value",
        "count_estimate",
        "total_rows",
    )
