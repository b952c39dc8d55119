"""Connected components by randomized contraction (Bögeholz, Brand and Todor 2020), with a map-side combiner.

Each iteration assigns the nodes new random ranks. Each task contracts its edges to stars centred on the lowest-ranked
node of each local component, every node is relabelled with its lowest-ranked adjacent centre, and edges between
different labels carry over to the next iteration. The expected number of iterations is logarithmic in the component
size, regardless of topology.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from wardloom.llm.groups import join_salted
from wardloom.scratch import checkpoint

# The increment and (shift, multiplier) pairs of SplitMix64, a bijection on 64-bit integers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def connected_components(edges: DataFrame, edges_per_task: int = 1 << 20) -> DataFrame:
    """Return each ``node`` in the long columns ``left`` and ``right`` with the ``label`` of its component.

    Each task buffers about ``edges_per_task`` edges at a time. As the graph shrinks it is coalesced into fewer
    partitions, so each task contracts more of it. Joins on centres are salted because one centre may absorb most nodes.
    """
    label_maps = []
    edges = edges.select("left", "right").distinct()
    while True:
        to_stars = partial(_contract_to_stars, len(label_maps), edges_per_task)
        stars = checkpoint(
            edges.mapInArrow(to_stars, "node long, centre long, rank long")
        )
        if not (n_edges := stars.count()):
            break
        label_map = checkpoint(
            stars.groupBy("node").agg(min_by("centre", "rank").alias("label"))
        )
        label_maps.append(label_map)
        edges = (
            join_salted(
                stars.filter("node != centre"),
                label_map.toDF("centre", "right"),
                "centre",
                salt_by="node",
            )
            .join(label_map.toDF("node", "left"), "node")
            .filter("left != right")
            .select("left", "right")
            .distinct()
            .coalesce(math.ceil(n_edges / edges_per_task))
        )
    labels = (
        label_maps.pop()
        if label_maps
        else stars.select("node", col("centre").alias("label"))
    )
    for label_map in reversed(label_maps):
        joined = join_salted(
            label_map,
            labels.toDF("label", "onward"),
            "label",
            salt_by="node",
            how="left",
        )
        labels = joined.select("node", coalesce("onward", "label").alias("label"))
    return labels


def local_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_stars(
    step: int, max_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in _buffer_batches(batches, max_edges):
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        ranks, first_indices, local_ids = np.unique(
            _random_ranks(endpoints, step), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        centres = local_components(*np.split(local_ids, 2), len(ranks))
        yield pa.record_batch(
            {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
        )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= max_edges:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _random_ranks(nodes: np.ndarray, step: int) -> np.ndarray:
    hashes = nodes.view(np.uint64) + np.uint64(step * _GOLDEN_GAMMA % 2**64)
    for shift, multiplier in _MIX_STEPS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes.view(np.int64)
