"""Suggested mappings for the medications sheet, for a curator to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardloom.operators.similarity import find_best_matches
from wardloom.sources.reader import Sources


def suggest_medication_categories(
    spark: SparkSession, source: str | Sources, min_score: int = 80
) -> DataFrame:
    """Fuzzy-match the label of each input item in use to the closest drug category, if any reaches ``min_score``."""
    sources = Sources.of(spark, source)
    input_items = sources.dictionary.filter("linksto = 'inputevents'").select(
        "itemid", "label"
    )
    categories = sources.vocabulary.sheet_table("med_groups").selectExpr(
        "lookup_key AS suggested_category"
    )
    best_matches = find_best_matches(
        input_items, "label", categories, "suggested_category", min_score
    )
    event_counts = (
        sources["inputevents"].groupBy("itemid").agg(count("*").alias("event_count"))
    )
    suggestions = input_items.join(event_counts, "itemid").join(
        best_matches, "label", "left"
    )
    return suggestions.select(
        "itemid", "label", "event_count", "suggested_category", "score"
    )
