"""Exact document deduplication using a 128-bit content hash, verified by byte comparison.

Rows are counted by hash, and those with a duplicate hash are grouped by their raw bytes. Because this is an
aggregation, duplicates are combined map-side and each text is shuffled once per task, however many copies it has.
Texts with a unique hash are not shuffled, unless there are too many duplicate hashes to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    isnull,
    md5,
    min_by,
    sha2,
    struct,
    unhex,
)

from wardloom.llm.groups import join_groups, row_tiebreaker, split_by_keys, row_struct
from wardloom.llm.texts import ascii_lower, text_or_empty
from wardloom.scratch import checkpoint

KeepStrategy = Literal["smallest", "largest"]
HashFunction = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    ignore_case: bool = False,
    content_hash: HashFunction = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Among identical texts, the one with the smallest or largest id is kept. ``ignore_case`` lowercases A to Z first.
    Null and empty texts form one group. Duplicate rows are each counted and share the same ``kept`` value. A row with a
    null id is kept only if all ids in its group are null. Different texts are never grouped, even if ``content_hash``
    collides.
    """
    content = _normalized_content(ignore_case)

    def build_groups(key: Column) -> tuple[DataFrame, DataFrame]:
        members = checkpoint(
            docs.select(
                "doc_id", key.alias("key"), sha2(content, 256).alias("text_sha256")
            )
        )
        keep_id = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id")
        return members, checkpoint(
            members.groupBy("key").agg(keep_id, count("*").alias("group_size"))
        )

    members, groups = build_groups(content_hash(content))
    if _has_hash_collision(
        docs, content, content_hash, groups.filter("group_size > 1").select("key")
    ):
        members, groups = build_groups(concat(content_hash(content), content))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return join_groups(members, groups, "key").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    ignore_case: bool = False,
    content_hash: HashFunction = md5_bytes,
) -> DataFrame:
    """Return exactly one unchanged row per :func:`find_exact_duplicates` group, even if that row is duplicated."""
    content = _normalized_content(ignore_case)
    duplicate_hashes = (
        docs.groupBy(content_hash(content).alias("key"))
        .count()
        .filter("count > 1")
        .select("key")
    )
    unique_docs, candidates = split_by_keys(
        docs, content_hash(content), checkpoint(duplicate_hashes)
    )
    id_order = {"smallest": col("doc_id"), "largest": bitwise_not("doc_id")}[keep]
    sort_key = struct(isnull("doc_id"), id_order, row_tiebreaker(candidates))
    return unique_docs.union(
        candidates.select(
            row_struct(candidates), content.alias("content"), sort_key.alias("order")
        )
        .groupBy(content_hash(col("content")), "content")
        .agg(min_by("row", "order").alias("row"))
        .select("row.*")
    )


def _normalized_content(ignore_case: bool) -> Column:
    return (ascii_lower(text_or_empty()) if ignore_case else text_or_empty()).cast(
        "binary"
    )


def _has_hash_collision(
    docs: DataFrame,
    content: Column,
    content_hash: HashFunction,
    duplicate_hashes: DataFrame,
) -> bool:
    """Return whether any of the ``duplicate_hashes`` is shared by two different contents."""
    _, candidates = split_by_keys(
        docs.select("text"), content_hash(content), duplicate_hashes
    )
    distinct_contents = candidates.select(content.alias("content")).distinct()
    return (
        not distinct_contents.groupBy(content_hash(col("content")))
        .count()
        .filter("count > 1")
        .isEmpty()
    )
