"""Filter low-quality documents with two fixed rules and an interpretable decision list learned from labelled data.

Assessment is a single pass with no shuffle: counts are computed per text, and the rules are a Spark expression on them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, xxhash64

from wardloom.llm.decision_list import DecisionList, learn_decision_list
from wardloom.llm.text_statistics import text_statistics
from wardloom.llm.texts import text_or_empty, with_struct_fields
from wardloom.llm.training import sample_labelled_docs

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Features available to the rules, as (numerator, denominator). The ratios are independent of text length, so rules
# learned from typical documents also apply to very long ones.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 50_000
) -> DecisionList:
    """Learn rules that match the documents whose ``labels.quality`` is 0.

    The rules are fitted to the statistics of at most ``max_training_docs`` labelled documents, sampled by id hash.
    Duplicate rows count once. Unless both classes are present, the list is empty and only the fixed rules apply.
    """
    features = _ratio_features(text_statistics(col("text")))
    examples = (
        sample_labelled_docs(docs, labels, "quality", max_training_docs)
        .select(
            "doc_id", "label", *(value.alias(name) for name, value in features.items())
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), *features)
        .limit(max_training_docs)
    )
    examples_pdf = pd.DataFrame(examples.collect(), columns=examples.columns)
    return learn_decision_list(
        examples_pdf[list(features)], ~examples_pdf["label"].astype(bool)
    )


def assess_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :data:`REPORTED_COUNTS` and the columns below to ``docs``. Each row is assessed on its own text only.

    - ``base_failed``: the text has under 20 words (including null or empty text), or over 30% are in repeated windows;
    - ``rejected_by``: the first learned rule that matches, or null;
    - ``kept``: the row passes both the fixed and the learned rules.
    """
    return with_struct_fields(docs, _build_verdict(rules))


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with the schema unchanged."""
    return docs.where(_build_verdict(rules)["kept"])


def _ratio_features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def _build_verdict(rules: DecisionList) -> Column:
    counts = text_statistics(text_or_empty())
    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    rejected_by = rules.first_match(_ratio_features(counts))
    return struct(
        *(counts[name].alias(name) for name in REPORTED_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & rejected_by.isNull()).alias("kept"),
        rejected_by.alias("rejected_by"),
    )
