"""BM25 ranking of all documents for a set of query items, without indexing the documents.

The items are indexed instead. An automaton over all their terms is broadcast, and each match maps to the items that
contain that term. The first corpus scan counts document frequencies. The second scores every document against every
item it shares a term with, and each task keeps only its top-k results. No texts or posting lists are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wardloom.llm.term_scanner import (
    TermCounts,
    TermScanner,
    build_scanner,
    extract_terms,
)
from wardloom.llm.texts import iter_slices, text_or_empty
from wardloom.operators.small import create_local_dataframe
from wardloom.scratch import checkpoint

# Number of scores and score contributions that a task processes at a time.
_CELLS_AT_ONCE = 1 << 20
# Top-k results are first merged in groups of this many tasks, so no single task receives all of an item's candidates.
_MERGE_WIDTH = 1024
# Size that each item adds to a block, excluding its text.
_ITEM_OVERHEAD_BYTES = 32

# Sentinel term ids under which the two corpus totals are aggregated along with the document frequencies.
_DOCUMENTS, _TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Given N documents with L terms in total, a term with document frequency df has the IDF weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b_percent + b_percent n N // L``, and a term that occurs tf times in it scores its weight times
    ``10^9 tf // (1000 tf + k1_tenths m)``.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def weights(self, document_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        idf_ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in document_frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
        )

    def saturations(
        self, matches: TermCounts, n_documents: int, n_terms: int
    ) -> np.ndarray:
        relative_lengths = [
            self.b_percent * length * n_documents // max(n_terms, 1)
            for length in matches.lengths.tolist()
        ]
        length_norms = 100 - self.b_percent + np.array(relative_lengths, np.int64)
        return (
            10**9
            * matches.frequencies
            // (
                1000 * matches.frequencies
                + self.k1_tenths * length_norms[matches.texts]
            )
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 20,
    scoring: Bm25 = Bm25(),
    max_block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each item's ``top_k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` needs ``item_id`` and ``text`` columns; every occurrence of a term in the text counts. Ranks start at 1,
    and ties are broken by ascending ``doc_id``, nulls last. A null or empty text has no terms: such an item returns no
    rows, and such a document is excluded from all statistics. Duplicate documents are each counted and ranked.
    Duplicate items are searched once, and different texts with the same ``item_id``, which may be null, are searched
    separately.

    To bound the broadcast size, items are processed in blocks of at most ``max_block_bytes``; a larger item gets its
    own block. Each block costs two scans of the documents, and the block size does not affect the result.
    """
    corpus = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    distinct_items = items.select(
        "item_id", text_or_empty().cast("binary").alias("text")
    ).distinct()
    keyed_items = checkpoint(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )
    rankings = [
        _search_block(corpus, block, top_k, scoring)
        for block in _iter_item_blocks(keyed_items, max_block_bytes)
    ]
    empty_df = create_local_dataframe(
        docs.sparkSession, [], "item long, doc_id long, score long, rank int"
    )
    ranked = reduce(DataFrame.unionByName, rankings, empty_df)
    return ranked.join(keyed_items, "item").select("item_id", "rank", "doc_id", "score")


def _iter_item_blocks(items: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in blocks, fetching one roughly block-sized partition at a time instead of collecting all."""
    total_bytes = (
        items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    block, block_bytes = [], 0
    for row in (
        items.select("item", "text")
        .repartition(total_bytes // max_bytes + 1)
        .toLocalIterator()
    ):
        if block and block_bytes + len(row.text) + _ITEM_OVERHEAD_BYTES > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(row)
        block_bytes += len(row.text) + _ITEM_OVERHEAD_BYTES
    if block:
        yield block


def _search_block(
    corpus: DataFrame, items: Sequence[Row], top_k: int, scoring: Bm25
) -> DataFrame:
    sc = corpus.sparkSession.sparkContext
    vocabulary, postings = _build_inverted_index([bytes(row.text) for row in items])
    # Broadcast plain tuples, because executors could not unpickle this package's classes from a broadcast variable.
    scanner = sc.broadcast(tuple(build_scanner(vocabulary)))

    partial_counts = corpus.select("text").mapInArrow(
        partial(_count_document_frequencies, scanner), "term long, n long"
    )
    aggregated = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    counts[aggregated["term"].to_numpy()] = aggregated["n"].to_numpy()
    totals = int(counts[_DOCUMENTS]), int(counts[_TERMS])

    item_keys = np.array([row.item for row in items], np.int64)
    index = sc.broadcast(
        (item_keys, scoring.weights(counts[: len(vocabulary)], totals[0]), *postings)
    )
    rank_partition = partial(_search_partition, scanner, index, scoring, totals, top_k)
    candidates = corpus.mapInArrow(rank_partition, "item long, doc_id long, score long")
    bucketed = candidates.withColumn("heat", floor(spark_partition_id() / _MERGE_WIDTH))
    ranked = checkpoint(
        _select_top_k(
            _select_top_k(bucketed, top_k, "item", "heat"), top_k, "item"
        ).drop("heat")
    )
    scanner.destroy()
    index.destroy()
    return ranked


def _build_inverted_index(
    texts: Sequence[bytes],
) -> tuple[list[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return the vocabulary and its postings in CSR form: per-term offsets, item indices and term frequencies."""
    vocabulary: dict[bytes, int] = {}
    postings = sorted(
        (vocabulary.setdefault(term, len(vocabulary)), item, term_freq)
        for item, text in enumerate(texts)
        for term, term_freq in Counter(extract_terms(text)).items()
    )
    terms, items, term_freqs = np.array(postings, np.int64).reshape(-1, 3).T.copy()
    return list(vocabulary), (
        np.searchsorted(terms, np.arange(len(vocabulary) + 1)),
        items,
        term_freqs,
    )


def _count_document_frequencies(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies and corpus totals, with one row per matched term."""
    scanner = TermScanner(*shared.value)
    counts = np.zeros(scanner.n_terms + 2, np.int64)
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            matches = scanner.count(texts.to_pylist())
            np.add.at(counts, matches.terms, 1)
            counts[_DOCUMENTS] += np.count_nonzero(matches.lengths)
            counts[_TERMS] += matches.lengths.sum()
    term_ids = np.flatnonzero(counts)
    yield pa.record_batch({"term": term_ids, "n": counts[term_ids]})


def _search_partition(
    shared: Broadcast,
    index: Broadcast,
    scoring: Bm25,
    totals: tuple[int, int],
    top_k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scanner, (item_keys, weights, *postings) = TermScanner(*shared.value), index.value
    top_docs = _TopKAccumulator(len(item_keys), top_k)
    for batch in batches:
        remaining_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            doc_ids = remaining_ids[: len(texts)]
            remaining_ids = remaining_ids[len(texts) :]
            matches = scanner.count(texts.to_pylist())
            term_scores = weights[matches.terms] * scoring.saturations(matches, *totals)
            for start, scores in _iter_score_matrices(
                matches, term_scores, len(item_keys), *postings
            ):
                top_docs.offer(doc_ids[start:], scores)
    items, negated_scores, is_null_id, doc_ids = top_docs.entries
    yield pa.record_batch(
        {
            "item": item_keys[items],
            "doc_id": pa.array(doc_ids, mask=is_null_id > 0),
            "score": -negated_scores,
        }
    )


def _iter_score_matrices(
    matches: TermCounts,
    term_scores: np.ndarray,
    n_items: int,
    offsets: np.ndarray,
    items: np.ndarray,
    term_freqs: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Add each match's score to the items containing its term. Yields (start index, scores) per chunk of texts."""
    fan_out = offsets[matches.terms + 1] - offsets[matches.terms]
    chunk_ids = (
        np.cumsum(np.bincount(matches.texts, fan_out, len(matches.lengths)) + n_items)
        // _CELLS_AT_ONCE
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
    ):
        chunk = slice(*np.searchsorted(matches.texts, [start, end]))
        n_postings = fan_out[chunk]
        postings = np.repeat(
            offsets[matches.terms[chunk] + 1] - np.cumsum(n_postings), n_postings
        ) + np.arange(n_postings.sum())
        flat_indices = (
            np.repeat((matches.texts[chunk] - start) * n_items, n_postings)
            + items[postings]
        )
        scores = np.zeros((end - start) * n_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores[chunk], n_postings) * term_freqs[postings],
        )
        yield start, scores.reshape(-1, n_items)


class _TopKAccumulator:
    """Running top-k documents per item. Each column of ``entries`` is (item, negated score, null-id flag, doc id)."""

    def __init__(self, n_items: int, top_k: int):
        self.entries = np.empty((4, 0), np.int64)
        self._top_k = top_k
        self._least_score = np.ones(n_items, np.int64)

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self._least_score)
        if not len(rows):
            return
        ids = doc_ids.take(rows)
        new_entries = [
            items,
            -scores[rows, items],
            np.asarray(ids.is_null()),
            ids.fill_null(0).to_numpy(),
        ]
        is_affected = np.isin(self.entries[0], items)
        candidates = np.concatenate([self.entries[:, is_affected], new_entries], axis=1)
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        ranks = np.arange(1, candidates.shape[1] + 1) - np.searchsorted(
            candidates[0], candidates[0]
        )
        kth_entries = candidates[:, ranks == self._top_k]
        self._least_score[kth_entries[0]] = -kth_entries[1]
        self.entries = np.concatenate(
            [self.entries[:, ~is_affected], candidates[:, ranks <= self._top_k]], axis=1
        )


def _select_top_k(candidates: DataFrame, top_k: int, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_k
    )
