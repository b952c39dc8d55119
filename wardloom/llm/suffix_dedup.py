"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts runs of suffixes and splits them into front-coded blocks, one per bucket. Spark shuffles the blocks, a
loser tree merges each bucket, and repeats appear as long common prefixes (LCPs) of adjacent suffixes. When the number
of buckets exceeds the maximum fan-out of one shuffle, the step is repeated over several levels, which keeps the run
size constant at any scale. Every level writes the suffixes to disk again, so to limit disk usage the sort runs in as
many waves as there are levels. Each wave handles a subset of the buckets and deletes its shuffle files before the next.

Repeats are resolved as soon as they occur in the same run, and only the earliest occurrence is forwarded, so even a
passage found in a third of the corpus adds little to its bucket. A hot seed, one that occurs in many distinct contexts,
would still skew its bucket, so the windows of hot seeds are sorted individually and partitioned by all their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardloom.llm import suffix_runs
from wardloom.llm.suffix_runs import LOCATION_DTYPE, WindowConfig, Suffixes
from wardloom.llm.texts import get_utf8_buffers, text_or_empty
from wardloom.operators.small import broadcast_if_small
from wardloom.scratch import checkpoint

RUN_SIZE = 120_000

_WINDOWS_PER_BATCH = 1 << 16
_MAX_TASKS = 100_000

# A seed is hot if a document sample estimates that it would exceed this fraction of a run. The result is the same for
# any set of hot seeds, so neither sampling nor capping the set can cause a missed repeat.
_HOT_SEED_SHARE = 0.02
_DOC_SAMPLE_MODULUS = 32
_MAX_HOT_SEEDS = 1_000_000

# Each row shuffled between levels is either a block addressed to a bucket or a byte span to remove.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("block", pa.binary()),
        *((name, pa.int64()) for name in ("bucket", "lane", "doc_id", "start", "end")),
    ]
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    run_size: int = RUN_SIZE,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept_bytes`` for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts earlier: in a
    document with a smaller id, or at a lower offset in the same document. Substrings may overlap, never cross document
    boundaries, and are matched against the original input. Spans are maximal and sorted, and may start or end inside a
    multi-byte character.

    Nothing is removed from null or short texts. Duplicate rows count as one document and do not match each other. Rows
    with a null id, or an id shared by different texts, cannot be ordered, so they are left intact and excluded from
    matching. ``run_size`` and ``max_fan_out`` only affect partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("bytes")
    )
    spans = find_repeats(docs, min_bytes, run_size, max_fan_out)
    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
    n_bytes = octet_length("bytes").cast("long")
    with_spans = texts.join(doc_spans, "doc_id", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    kept_bytes = _remove_spans(col("bytes"), col("removed"))
    return with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "removed", kept_bytes.alias("kept_bytes")
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    run_size: int = RUN_SIZE,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of each maximal span that :func:`remove_repeats` removes."""
    if not 2 <= min_bytes <= 4096 or max_fan_out < 2:
        raise ValueError(
            "min_bytes must be from 2 to 4096, and max_fan_out at least 2."
        )
    texts = _get_addressable_texts(docs)
    plan = _plan_sort(texts, WindowConfig(min_bytes), run_size, max_fan_out)
    wave_spans = [
        _find_repeats_in_wave(texts, replace(plan, wave=wave))
        for wave in range(plan.levels)
    ]
    return _merge_overlapping_spans(reduce(DataFrame.unionByName, wave_spans))


def _get_addressable_texts(docs: DataFrame) -> DataFrame:
    """Drop rows whose id is null or maps to more than one distinct text.

    Ids are almost always unique, so they are checked for duplicates before any text is hashed.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    version_counts = texts.groupBy("doc_id").agg(
        count_distinct(sha2("text", 256)).alias("versions")
    )
    ambiguous_ids = checkpoint(version_counts.where("versions > 1").select("doc_id"))
    return texts.join(broadcast_if_small(ambiguous_ids), "doc_id", "left_anti")


def _find_repeats_in_wave(texts: DataFrame, plan: _SortPlan) -> DataFrame:
    """Find and checkpoint one wave's repeated spans. Equal windows share a routing key, and therefore a wave."""
    # A total order makes a retried task build the same runs, so output from different attempts can be safely mixed.
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        plan.make_runs, _MESSAGE_SPARK_SCHEMA
    )
    for level in range(1, plan.levels + 1):
        # Merge groups are few and similar in size, so assign them to partitions round-robin. Spans pass through the
        # same shuffle, hash-partitioned by document, so that no level is computed twice.
        merge_id = col("bucket") * plan.fan_out ** (plan.levels - level) + col("lane")
        n_tasks = min(plan.fan_out**plan.levels, _MAX_TASKS)
        partition_id = pmod(coalesce(merge_id, xxhash64("doc_id")), lit(n_tasks)).cast(
            "int"
        )
        shuffled = messages.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "bucket", "lane"
        )
        messages = shuffled.mapInArrow(
            replace(plan, level=level).merge_buckets, _MESSAGE_SPARK_SCHEMA
        )
    spans = _merge_overlapping_spans(messages.select("doc_id", "start", "end"))
    checkpointed = checkpoint(spans)
    # The shuffle files are larger than the corpus and are no longer needed once the spans are checkpointed.
    spans.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


@dataclass(frozen=True, eq=False)
class _SortPlan:
    """Sort parameters shared by all tasks of a given level and wave. Level 0 reads the texts.

    After level ``n``, each block is addressed to one of ``fan_out ** (n + 1)`` buckets. A bucket's runs are divided
    into sub-partitions (lanes) so that each merge reads about ``fan_out`` blocks. The number of lanes shrinks at each
    level, down to one at the last.
    """

    geometry: WindowConfig
    run_size: int
    crowded_seeds: np.ndarray
    fan_out: int = 1
    levels: int = 1
    level: int = 0
    wave: int = 0

    def make_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in self._sorted_runs(batches):
            lane = (
                xxhash.xxh32_intdigest(run.places[:16].tobytes())
                % self.fan_out**self.levels
            )
            yield from self._pass_on(
                run, suffix_runs.common_prefix_lengths(run.ahead), 0, lane
            )

    def merge_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        current_key, blocks = None, []
        for batch in batches:
            yield batch.filter(batch["block"].is_null()).cast(_MESSAGE_ARROW_SCHEMA)
            for row in np.flatnonzero(batch["block"].is_valid()):
                merge_key = batch["bucket"][row].as_py(), batch["lane"][row].as_py()
                if blocks and merge_key != current_key:
                    yield from self._pass_on(
                        *suffix_runs.merge_packed_runs(blocks, self.geometry),
                        *current_key,
                    )
                    blocks = []
                current_key = merge_key
                blocks.append(batch["block"][row].as_py())
        if blocks:
            yield from self._pass_on(
                *suffix_runs.merge_packed_runs(blocks, self.geometry), *current_key
            )

    def count_seeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the distinct contexts of each seed, per run."""
        for run in self._sorted_runs(batches):
            _, distinct_rows = np.unique(
                suffix_runs.hash_rows(np.hstack([run.ahead, run.behind])),
                return_index=True,
            )
            seeds, counts = np.unique(
                self._seeds(run)[distinct_rows], return_counts=True
            )
            yield pa.record_batch({"seed": seeds.astype(np.int64), "n": counts})

    def _pass_on(
        self, run: Suffixes, lcps: np.ndarray, bucket: int, lane: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit spans for the resolved suffixes and route the rest to the next level's buckets."""
        rows, is_repeat = suffix_runs.find_repeated_windows(run, lcps, self.geometry)
        locations = run.places[rows]
        is_last_level = self.level == self.levels
        n_windows = locations["ahead"] + locations["behind"] - self.geometry.window + 1
        is_resolved = is_repeat.sum(axis=1) >= (1 if is_last_level else n_windows)
        yield _build_span_batch(
            locations[is_resolved], is_repeat[is_resolved], self.geometry
        )
        if is_last_level:
            return
        remaining = np.delete(np.arange(len(run)), rows[is_resolved])
        run.places["route"], radix_digits = np.divmod(run.places["route"], self.fan_out)
        remaining = remaining[np.argsort(radix_digits[remaining], kind="stable")]
        unique_digits, block_starts = np.unique(
            radix_digits[remaining], return_index=True
        )
        blocks = [
            suffix_runs.pack_run(run[block_rows])
            for block_rows in np.split(remaining, block_starts[1:])
        ]
        buckets = bucket * self.fan_out + unique_digits.astype(np.int64)
        yield _build_message_batch(
            bucket=buckets, lane=[lane // self.fan_out] * len(blocks), block=blocks
        )

    def _sorted_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Suffixes]:
        parts, n_suffixes = [], 0
        for batch in batches:
            data, offsets = get_utf8_buffers(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for chunk_start in range(
                0, len(data) - self.geometry.window + 1, _WINDOWS_PER_BATCH
            ):
                chunk = data[
                    chunk_start : chunk_start
                    + _WINDOWS_PER_BATCH
                    + self.geometry.window
                    - 1
                ]
                parts.append(self._sample(chunk, offsets - chunk_start, doc_ids))
                n_suffixes += len(parts[-1])
                if n_suffixes >= self.run_size:
                    run = Suffixes.concatenate(parts)
                    parts = []
                    n_suffixes = 0
                    run = run.sorted()
                    yield run
        if n_suffixes:
            yield Suffixes.concatenate(parts).sorted()

    def _sample(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Suffixes:
        """Sample this wave's suffixes for the windows of ``data``, where documents start at ``offsets``."""
        window = self.geometry.window
        minimizers = suffix_runs.find_minimizers(data, self.geometry)
        is_first_window = np.diff(minimizers, prepend=-1) > 0
        is_first_window[offsets[(offsets >= 0) & (offsets < len(minimizers))]] = True
        first_windows = np.flatnonzero(is_first_window)
        doc_indices = np.searchsorted(offsets, first_windows, "right") - 1
        last_windows = np.minimum(
            np.append(first_windows[1:], len(minimizers)) - 1,
            offsets[doc_indices + 1] - window,
        )
        first_windows, last_windows, doc_indices = (
            values[first_windows <= last_windows]
            for values in (first_windows, last_windows, doc_indices)
        )

        def build_suffixes(
            starts: np.ndarray,
            first_windows: np.ndarray,
            last_windows: np.ndarray,
            doc_indices: np.ndarray,
        ) -> Suffixes:
            locations = np.zeros(len(starts), LOCATION_DTYPE)
            locations["doc_id"], locations["start"] = (
                doc_ids[doc_indices],
                starts - offsets[doc_indices],
            )
            locations["ahead"], locations["behind"] = (
                last_windows + window - starts,
                starts - first_windows,
            )
            return suffix_runs.extract_suffixes(data, starts, locations, self.geometry)

        sample = build_suffixes(
            minimizers[first_windows], first_windows, last_windows, doc_indices
        )
        sample.places["route"] = self._seeds(sample)
        is_hot = self._is_crowded(sample.places["route"])
        if is_hot.any():
            counts = (last_windows - first_windows + 1)[is_hot]
            starts = np.arange(counts.sum()) + np.repeat(
                last_windows[is_hot] + 1 - np.cumsum(counts), counts
            )
            hot_windows = build_suffixes(
                starts, starts, starts, np.repeat(doc_indices[is_hot], counts)
            )
            hot_windows.places["route"] = suffix_runs.hash_rows(hot_windows.ahead)
            sample = Suffixes.concatenate([sample[~is_hot], hot_windows])
        routing_keys, waves = np.divmod(sample.places["route"], self.levels)
        sample.places["route"] = routing_keys % self.fan_out**self.levels
        return sample[waves == self.wave]

    def _seeds(self, suffixes: Suffixes) -> np.ndarray:
        return suffix_runs.hash_rows(suffixes.ahead[:, : self.geometry.seed])

    def _is_crowded(self, seeds: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.crowded_seeds, seeds, "right") > np.searchsorted(
            self.crowded_seeds, seeds
        )


def _plan_sort(
    texts: DataFrame, config: WindowConfig, run_size: int, max_fan_out: int
) -> _SortPlan:
    """Detect hot seeds and plan a sort with about one run per bucket, using as few levels as the fan-out allows."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(1, math.ceil(2 * n_bytes / (config.reach + 2) / run_size))
    levels = max(1, math.ceil(math.log(n_buckets, max_fan_out)))
    sampling_plan = _SortPlan(config, run_size, np.empty(0, np.uint32))
    hot_seed_rows = (
        texts.where(xxhash64("doc_id") % _DOC_SAMPLE_MODULUS == 0)
        .mapInArrow(sampling_plan.count_seeds, "seed long, n long")
        .groupBy("seed")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > max(2, _HOT_SEED_SHARE * run_size / _DOC_SAMPLE_MODULUS))
        .orderBy(desc("n"), "seed")
        .take(_MAX_HOT_SEEDS)
    )
    hot_seeds = np.sort(np.array([row.seed for row in hot_seed_rows], np.uint32))
    return _SortPlan(
        config,
        run_size,
        hot_seeds,
        math.ceil((n_buckets / levels) ** (1 / levels)),
        levels,
    )


def _build_message_batch(**columns: Iterable) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _MESSAGE_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, _MESSAGE_ARROW_SCHEMA)


def _build_span_batch(
    locations: np.ndarray, is_repeat: np.ndarray, config: WindowConfig
) -> pa.RecordBatch:
    """Build one span per suffix, from its first repeated window to its last. Its windows all overlap, leaving no gaps."""
    min_offsets = is_repeat.argmax(axis=1)
    max_offsets = config.reach - is_repeat[:, ::-1].argmax(axis=1)
    starts = locations["start"].astype(np.int64)
    return _build_message_batch(
        doc_id=locations["doc_id"].copy(),
        start=starts - max_offsets,
        end=starts - min_offsets + config.window,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = spans.withColumn(
        "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    with_group_start = with_boundaries.withColumn(
        "opened", F.max("opens").over(doc_window)
    )
    return with_group_start.groupBy("doc_id", col("opened").alias("start")).agg(
        F.max("end").alias("end")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. ``array_join`` requires strings; the casts preserve every byte."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(content)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
