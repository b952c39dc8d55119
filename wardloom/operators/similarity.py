"""Fuzzy-match strings to their most similar term, using n-gram blocking to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lower, trim

from wardloom.operators.duplicates import keep_first

_MAX_NGRAM_LENGTH = 3


def find_best_matches(
    texts_df: DataFrame,
    text_col: str,
    terms_df: DataFrame,
    term_col: str,
    min_score: int = 80,
) -> DataFrame:
    """Return the term with the highest ``score`` for each distinct text, if it is at least ``min_score``.

    Case and leading or trailing spaces are ignored. A term contained in the text scores 100; otherwise the
    score is the Levenshtein similarity as a percentage of the longer string. Ties go to the longer term, so
    'norepinephrine' is preferred over its substring 'epinephrine'.

    ``min_score`` allows a term at most k edits. If it is split into k + 1 segments, at least one appears
    unchanged in every matching text, so joining segment prefixes to text n-grams misses no match.
    """
    if not 0 < min_score <= 100:
        raise ValueError("min_score must be above 0 and at most 100")
    num_segments = f"(length(_term) * {100 - min_score} DIV {min_score} + 1)"
    segment_length = f"(length(_term) DIV {num_segments})"
    segment_prefix = f"substring(_term, int(n * {segment_length} + 1), int(least({segment_length}, {_MAX_NGRAM_LENGTH})))"
    term_ngrams_df = _normalize_distinct_texts(terms_df, term_col, "_term").selectExpr(
        "*",
        f"explode(array_distinct(transform(sequence(0, {num_segments} - 1), n -> {segment_prefix}))) AS _probe",
    )
    fixed_width_ngrams = "transform(sequence(1, length(_text) + 1), start -> substring(_text, start, width))"
    all_ngrams = f"flatten(transform(sequence(0, {_MAX_NGRAM_LENGTH}), width -> {fixed_width_ngrams}))"
    text_ngrams_df = _normalize_distinct_texts(texts_df, text_col, "_text").selectExpr(
        "*", f"explode(array_distinct({all_ngrams})) AS _probe"
    )

    max_length = "greatest(length(_text), length(_term))"
    score_expr = f"if(contains(_text, _term), 100D, 100D * ({max_length} - levenshtein(_text, _term)) / {max_length})"
    scored_df = text_ngrams_df.join(term_ngrams_df, "_probe").selectExpr(
        text_col, term_col, f"{score_expr} AS score"
    )
    return keep_first(
        scored_df.filter(col("score") >= min_score),
        [text_col],
        [-col("score"), -length(term_col), term_col],
    )


def _normalize_distinct_texts(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    return (
        df.select(input_col)
        .dropna()
        .distinct()
        .withColumn(output_col, lower(trim(input_col)))
    )
