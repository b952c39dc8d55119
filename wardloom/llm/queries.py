"""Run each operator with production settings on a corpus directory's ``documents``, ``labels`` and ``benchmark`` tables.

Most reports have one row per document, with digests in place of long outputs. The step functions take the documents
produced by the previous step and are the building blocks of the corpus pipeline.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    format_string,
    get,
    lit,
    sha2,
    size,
)

from wardloom.llm import (
    byte_bpe,
    curriculum,
    exact_dedup,
    language,
    lexical_search,
    pii,
    quality,
    quality_classifier,
    secret_scan,
    simhash,
    suffix_dedup,
    toxicity,
)
from wardloom.llm.spans import format_spans, filter_by_kind
from wardloom.llm.training import in_fold

log = logging.getLogger(__name__)

EXACT_DEDUP_OPTIONS = {"keep": "largest", "ignore_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 3, "max_distance": 3}
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Sources are assigned overall weights of 5, 2 and 1 round-robin. Training starts with a uniform mix and shifts toward
# the higher-weighted sources.
SCHEDULES = ((2.0, 5.0, 8.0), (2.0, 2.0, 2.0), (2.0, 0.75, 0.5))
BUDGET = curriculum.Budget(share=1.0, max_epochs=3)


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, corpus_dir).select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, corpus_dir, "labels"))
    return quality.assess_quality(docs, rules).drop("text")


def exact_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, corpus_dir), **EXACT_DEDUP_OPTIONS
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the fixed-pattern matches."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, corpus_dir)),
        secret_scan.PATTERN_KINDS,
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's toxicity. One third of the documents are ``held_out`` from training."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(3, 1)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def language_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's predicted language. One quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(4, 2)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    near_duplicates = simhash.find_near_duplicates(
        read_table(spark, corpus_dir), **NEAR_DEDUP_OPTIONS
    )
    return near_duplicates.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the format matches."""
    return _build_span_report(
        pii.find_pii(read_table(spark, corpus_dir)), pii.SEED_KINDS
    )


def mix_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the words sampled from each document, its source's size and target, and its first position in the mix."""
    docs = read_table(spark, corpus_dir)
    plan = curriculum.plan_mix(
        docs, curriculum.assign_schedules(docs, SCHEDULES), BUDGET
    )
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    )


def token_report(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    return _compute_token_digests(read_table(spark, corpus_dir), tokenizer_dir)


def repeat_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, and a digest of the rest."""
    deduplicated = suffix_dedup.remove_repeats(
        read_table(spark, corpus_dir), min_bytes=100
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def search_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the top 20 matching documents for each benchmark item, to surface possible benchmark contamination."""
    return lexical_search.search(
        read_table(spark, corpus_dir),
        read_table(spark, corpus_dir, "benchmark"),
        top_k=20,
    )


def quality_score_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality classifier score. One quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, corpus_dir)
    held_out = in_fold(4, 2)
    model = quality_classifier.train_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed rules and the rules learned from the corpus labels."""
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, corpus_dir, "labels"))
    )


def filter_exact_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document per duplicate group, as defined by :func:`exact_duplicate_report`."""
    return exact_dedup.drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def filter_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document per connected component, as defined by :func:`near_duplicate_report`."""
    return simhash.drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as often as the :func:`mix_report` plan samples it."""
    return curriculum.build_mix(
        docs, curriculum.assign_schedules(docs, SCHEDULES), BUDGET
    )


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each row of the mix, returning the :func:`token_report` columns, ``training_order`` and ``token_ids``.

    The order can only be recovered from the mix's files. Rows from any other source are still encoded, but their
    ``training_order`` is null.
    """
    if curriculum.has_file_order(docs):
        docs_with_order = curriculum.with_training_order(docs)
    else:
        log.warning(
            "These documents do not come straight from the files of a mix, so their training_order is null"
        )
        docs_with_order = docs.withColumn("training_order", lit(None).cast("long"))
    return _compute_token_digests(
        docs_with_order, tokenizer_dir, "training_order", "token_ids"
    )


def _compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None, *extra_columns: str
) -> DataFrame:
    """Compute token counts and digests. The rank file is read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return byte_bpe.encode_texts(docs, tokenizer, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def _build_span_report(
    docs_with_spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    spans = col("spans")
    return docs_with_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
