"""Fold assignment and sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from wardloom.llm.texts import text_or_empty
from wardloom.scratch import checkpoint


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and boolean ``label`` for the ``max_docs`` labelled documents with the lowest id hash.

    Labels with no matching document do not count towards the limit, so a shard can be trained with the labels of the
    full corpus. Null labels are ignored, and the maximum is used when an id has several. The bounded list of ids is
    broadcast to avoid shuffling the text.
    """
    candidates = checkpoint(
        labels.dropna(subset=["doc_id", label_col])
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("boolean")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Prefilter ids whose hash is far above the cutoff; otherwise every task would send its own top-k to be merged.
    id_hash = xxhash64("doc_id")
    prefiltered = candidates.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * max_docs + 100) / max(candidates.count(), 1)
    )
    sampled = prefiltered.orderBy(id_hash, "doc_id").limit(max_docs)
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
