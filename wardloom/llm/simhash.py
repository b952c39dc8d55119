"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Only distinct fingerprints are linked, so exact duplicates add no comparisons. Candidates are bucketed by Golay-code
LSH keys, which have no false negatives, and verified by exact Hamming distance. Each bucket emits at most one edge per
fingerprint rather than all pairs. Oversized buckets are first split into smaller ones, also without false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from wardloom.llm import golay
from wardloom.llm.components import connected_components, local_components
from wardloom.llm.groups import drop_unselected, join_groups, join_lookup, join_salted
from wardloom.llm.texts import map_texts, text_or_empty
from wardloom.scratch import checkpoint

HASH_SEED = 42

# Each fingerprint explodes into about 50 LSH keys, which Spark cannot account for when it sizes partitions.
_FINGERPRINTS_PER_TASK = 20_000
_MAX_TASKS = 100_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    Each bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased, words
    are split on ASCII whitespace, and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprint, shingle_words), text, pa.int64())


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id
    in the connected component, or null if all its ids are null. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Duplicate rows get the same result. ``max_bucket`` only affects partitioning.
    """
    members = checkpoint(
        docs.select(
            "doc_id", simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    clusters = _cluster_fingerprints(members, col("doc_id"), max_distance, max_bucket)
    components = checkpoint(
        clusters.groupBy("label").agg(F.min("first").alias("component_id"))
    )
    assignments = checkpoint(
        join_salted(clusters, components, "label", salt_by="fingerprint").drop(
            "label", "first"
        )
    )
    return join_groups(members, assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`find_near_duplicates` component: the one with the smallest id.

    Ties between equal or null ids are broken by content hash.
    """
    row_key = struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64(text_or_empty()).alias("content"),
    )
    fingerprint = simhash(text_or_empty(), shingle_words)
    members = checkpoint(
        docs.select(row_key.alias("identity"), fingerprint.alias("fingerprint"))
    )
    clusters = _cluster_fingerprints(members, col("identity"), max_distance, max_bucket)
    selected_keys = clusters.groupBy("label").agg(F.min("first")).drop("label")
    return drop_unselected(docs, row_key, members.select("identity"), selected_keys)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 1024
) -> DataFrame:
    """Build ``left``/``right`` edges between the distinct values of ``fingerprint``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys guarantee distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}."
        )
    if max_bucket < 2**max_distance:
        raise ValueError(
            f"A bucket must be able to hold {2**max_distance} fingerprints."
        )
    n_tasks = max(math.ceil(fingerprints.count() / _FINGERPRINTS_PER_TASK), 1)
    repartitioned = fingerprints.select("fingerprint").repartition(
        min(n_tasks, _MAX_TASKS)
    )
    entries = repartitioned.mapInArrow(_explode_lsh_keys, "key long, fingerprint long")
    partitioned_by_key = _split_oversized_buckets(
        entries, max_distance, max_bucket
    ).repartition("key")
    # A total order makes a retried task emit the same edges, so output from different attempts can be safely mixed.
    buckets = partitioned_by_key.sortWithinPartitions("key", "fingerprint")
    return buckets.mapInArrow(
        partial(_verify_candidates, max_distance), "left long, right long"
    )


def _compute_fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _cluster_fingerprints(
    members: DataFrame, row_key: Column, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum key (``first``), ``group_size`` and component ``label``."""
    distinct = checkpoint(
        members.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), count("*").alias("group_size")
        )
    )
    labels = connected_components(
        link_fingerprints(distinct, max_distance, max_bucket)
    ).toDF("fingerprint", "label")
    labelled = distinct.join(labels, "fingerprint", "left")
    return checkpoint(labelled.withColumn("label", coalesce("label", "fingerprint")))


def _explode_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys, row_indices = golay.generate_lsh_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Rekey buckets larger than ``max_bucket`` until none remain, so that every close pair still shares a key.

    The bits that vary within a bucket are partitioned into ``max_distance + 1`` masks. By the pigeonhole principle, a
    close pair agrees on all bits of at least one mask, so each fingerprint gets one new key per mask. The new buckets
    have fewer varying bits, which guarantees termination.
    """
    finished_parts = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = entries.groupBy("key").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _round_robin_masks(col("varying"), max_distance + 1)
        oversized = checkpoint(
            bucket_stats.filter(col("size") > max_bucket).select(
                "key", masks.alias("hands")
            )
        )
        if oversized.isEmpty():
            break
        with_masks = join_lookup(
            entries, oversized, "key", salt_by="fingerprint", how="left"
        )
        finished_parts.append(with_masks.filter(isnull("hands")).drop("hands"))
        exploded = with_masks.select(
            "key", "fingerprint", explode("hands").alias("hand")
        )
        sub_bucket_key = xxhash64(
            "key", "hand", col("fingerprint").bitwiseAND(col("hand"))
        )
        entries = checkpoint(
            exploded.select(sub_bucket_key.alias("key"), "fingerprint")
        )
    for part in finished_parts:
        entries = entries.unionByName(part)
    return entries


def _round_robin_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` bitmasks."""
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(64))
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda bit, i: i % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each bucket and yield spanning edges.

    Input must be sorted by key. The last bucket of a batch is buffered because it may continue in the next batch.
    """
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _build_spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_edges(keys, fingerprints, max_distance)


def _build_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the close pairs, comparing rows at increasing offsets in all buckets at once."""
    rows = np.arange(len(keys))
    remaining_in_bucket = np.searchsorted(keys, keys, "right") - rows - 1
    pairs = [np.empty((2, 0), np.int64)]
    active_rows = rows
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        active_rows = active_rows[remaining_in_bucket[active_rows] >= offset]
        differing_bits = (
            fingerprints[active_rows] ^ fingerprints[active_rows + offset]
        ).view(np.uint64)
        matched_rows = active_rows[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(np.stack([matched_rows, matched_rows + offset]))
    roots = local_components(*np.concatenate(pairs, axis=1), len(keys))
    is_non_root = roots != rows
    return pa.record_batch(
        {"left": fingerprints[is_non_root], "right": fingerprints[roots[is_non_root]]}
    )
