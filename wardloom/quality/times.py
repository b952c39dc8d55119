"""Checks for timestamps that are inconsistent or cannot be converted to UTC."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.reshape import unpivot_long
from wardloom.sources.reader import Sources

# Source columns that are converted to UTC timestamps in the output tables.
UTC_CONVERTED_COLUMNS = {
    "admissions": ("admittime", "dischtime", "deathtime"),
    "transfers": ("intime", "outtime"),
    "chartevents": ("charttime", "storetime"),
    "labevents": ("charttime", "storetime"),
    "procedureevents": ("endtime",),
    "inputevents": ("starttime", "endtime"),
}


def clock_change_audit(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Count values per source timestamp column and DST case. Ambiguous times become null in the output tables."""
    sources = Sources.of(spark, source)
    dst_case = sources.clock.conversion_case("local_time").alias("clock_case")

    def classify_timestamps(table: str) -> DataFrame:
        timestamps = unpivot_long(
            sources[table],
            [],
            UTC_CONVERTED_COLUMNS[table],
            "column_name",
            "local_time",
        )
        return timestamps.select(
            lit(table).alias("source_table"), "column_name", dst_case
        )

    classified = reduce(
        DataFrame.unionByName, map(classify_timestamps, UTC_CONVERTED_COLUMNS)
    )
    return classified.groupBy(*classified.columns).agg(count("*").alias("value_count"))


def admissions_after_death(spark: SparkSession, source: str | Sources) -> DataFrame:
    """Find admissions whose admission or death time is later than the death time in the patient table."""
    admissions = Sources.of(spark, source)["admissions"].select(
        "hadm_id", "subject_id", "admittime", "deathtime"
    )
    deaths = (
        admissions.dropna(subset="deathtime")
        .groupBy("subject_id")
        .agg(F.min("deathtime").alias("first_death"))
    )
    return (
        join_group_aggregates(admissions, deaths, ["subject_id"])
        .filter("greatest(admittime, deathtime) > first_death")
        .selectExpr(
            "*",
            "if(deathtime > first_death, 'second_death', 'admitted_after_death') AS conflict",
        )
    )
