"""Score quality with logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al. 2013).

Training uses iterative parameter mixing (McDonald et al. 2010). The examples are hash-partitioned into shards. In each
epoch, every shard starts from the broadcast state and runs online FTRL updates over its examples, and the resulting
states are averaged. L1 regularization leaves most weights at exactly zero, and a score is computed from the dot product
of the nonzero weights with a text's sparse vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64

from wardloom.llm.ngram_features import NgramHasher
from wardloom.llm.texts import map_slices, iter_slices, text_or_empty
from wardloom.llm.training import sample_labelled_docs
from wardloom.scratch import checkpoint

# Number of state values per block. Blocks are averaged independently, in parallel.
_BLOCK_SIZE = 1 << 16
# Hashing is fastest when its working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-bucket learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 regularization.

    The state has two rows: ``z``, each bucket's adjusted gradient sum, and ``n``, its sum of squared gradients.
    """

    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularized FTRL objective for ``state``."""
        z, n = state
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: bool
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state.take(buckets, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        state[0][buckets] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][buckets] = new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A sparse logistic regression model, stored as its nonzero ``weights`` and their ``buckets``."""

    hasher: NgramHasher
    buckets: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(self.hasher.n_buckets, np.float32)
        dense_weights[self.buckets] = self.weights
        return pa.array(_sigmoid(self.hasher.vectors(texts).dot(dense_weights)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 50_000,
    epochs: int = 3,
    docs_per_shard: int = 4_000,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Fit the model to ``labels.quality`` on at most ``max_training_docs`` documents, sampled by id hash.

    Features come from the text only. Null text is treated as empty, duplicate rows count once, and rows with a null
    label or id are ignored. The model does not depend on row order or partitioning. With no training examples, it
    scores every text 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_training_docs)
    n_shards = max(
        math.ceil(sample.select("doc_id").distinct().count() / docs_per_shard), 1
    )
    shuffle_key = xxhash64(lit("order"), "doc_id")
    examples = checkpoint(
        sample.select(
            pmod(shuffle_key, n_shards).alias("shard"),
            shuffle_key.alias("lot"),
            "label",
            make_valid_utf8("text"),
        )
        .toDF("shard", "lot", "label", "text")
        .repartitionByRange(n_shards, "shard")
        .distinct()
        .sortWithinPartitions("shard", "lot", "text")
    )
    state = np.zeros((2, hasher.n_buckets))
    for _ in range(epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        shard_states = examples.mapInArrow(
            partial(_train_shards, hasher, optimizer, broadcast_state),
            "start long, sums binary",
        )
        for start, block in (
            shard_states.groupBy("start")
            .applyInArrow(_average_shard_states, shard_states.schema)
            .collect()
        ):
            state.ravel()[start : start + _BLOCK_SIZE] = np.frombuffer(
                block, np.float32
            )
        broadcast_state.destroy()
    weights = optimizer.weights(state)
    return QualityModel(hasher, np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the probability that a document is high quality, based only on its full text.

    Null, empty or blank text is scored by the intercept alone. Rows are scored independently, with no shuffle.
    """
    return docs.withColumn(
        "score",
        map_slices(model.probabilities, text_or_empty(), pa.float64(), _SLICE_BYTES),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _train_shards(
    hasher: NgramHasher,
    optimizer: FtrlOptimizer,
    shared: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard for one epoch and yield its resulting state, split into blocks."""

    def iter_examples() -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        for batch in batches:
            shard_label_pairs = zip(
                batch["shard"].to_pylist(), batch["label"].to_pylist(), strict=True
            )
            for features in map(
                hasher.vectors, iter_slices(batch["text"], _SLICE_BYTES)
            ):
                for (start, end), (shard, label) in zip(
                    pairwise(features.bounds), shard_label_pairs, strict=False
                ):
                    yield shard, features.buckets[start:end], features.values[
                        start:end
                    ], label

    for _, shard_examples in groupby(iter_examples(), itemgetter(0)):
        state = shared.value.copy()
        for _, *example in shard_examples:
            optimizer.update(state, *example)
        flat_state, starts = state.astype(np.float32).ravel(), range(
            0, state.size, _BLOCK_SIZE
        )
        yield pa.record_batch(
            {
                "start": starts,
                "sums": [
                    flat_state[start : start + _BLOCK_SIZE].tobytes()
                    for start in starts
                ],
            }
        )


def _average_shard_states(blocks: pa.Table) -> pa.Table:
    """Average one state block across shards, sorting first to make the floating-point sum deterministic."""
    mean = np.mean(
        [
            np.frombuffer(block, np.float32)
            for block in sorted(blocks["sums"].to_pylist())
        ],
        axis=0,
    )
    return pa.table({"start": blocks["start"][:1], "sums": [mean.tobytes()]})
