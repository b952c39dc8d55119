"""Skew-tolerant joins and filters between documents and their groups, where one group may hold much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardloom.scratch import checkpoint

ROWS_PER_SALT = 128
MAX_SALTS = 16_384
# Limits the broadcast size. Any group outside the largest 10,000 holds less than 0.01% of the rows.
MAX_SALTED_GROUPS = 10_000
# This many narrow rows take a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row``, so their names cannot collide with temporary columns."""
    return struct(docs["*"]).alias("row")


def row_tiebreaker(docs: DataFrame) -> Column:
    """Return a hash of the row's content, used to break ties deterministically."""
    hashable_cols = [
        docs[index]
        for index, (_, dtype) in enumerate(docs.dtypes)
        if "map<" not in dtype and dtype != "variant"
    ]
    return xxhash64(*hashable_cols)


def with_duplicate_index(df: DataFrame, key: str) -> DataFrame:
    """Add a ``repeat`` column with each row's zero-based index within its ``key``, which must not be null.

    This avoids a window over all rows of a key: the index is the row's position within its partition plus the key's row
    count in earlier partitions. The rows are checkpointed first so that a retried task sees the same partitions.
    """
    checkpointed = checkpoint(df.withColumn("part", spark_partition_id()))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("part")) - col("count")
    partition_offsets = (
        checkpointed.groupBy(key, "part")
        .count()
        .select(key, "part", offset.alias("earlier"))
    )
    local_index = row_number().over(Window.partitionBy(key, "part").orderBy(key)) - 1
    return checkpointed.join(partition_offsets, [key, "part"]).select(
        *df.columns, (col("earlier") + local_index).alias("repeat")
    )


def join_groups(members: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join each member to its group's row. ``members`` needs a ``doc_id`` column and ``groups`` a ``group_size``.

    Members of large groups are salted by id, and the group's row is replicated for each salt. ``groups`` is read
    twice, so it should be checkpointed.
    """
    return join_salted(members, groups, key, salt_by="doc_id", sizes=groups)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``df`` by ``salt_by`` to spread them across tasks.

    ``sizes`` has one row per key with its ``group_size``. If omitted, it is computed with an extra scan of ``df``.
    """
    if sizes is None:
        sizes = df.groupBy(key).agg(count("*").alias("group_size"))
    salts_needed = least(ceil(col("group_size") / ROWS_PER_SALT), lit(MAX_SALTS))
    largest_groups = (
        sizes.filter(salts_needed > 1)
        .orderBy(desc("group_size"), key)
        .limit(MAX_SALTED_GROUPS)
    )
    hot_keys = broadcast(largest_groups.select(key, salts_needed.alias("salts")))
    n_salts = coalesce("salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")

    # Null keys never match, so their rows can take any salt.
    salted_df = with_salt(
        df, pmod(xxhash64(salt_by), when(isnull(key), MAX_SALTS).otherwise(n_salts))
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join if ``lookup`` is small, else use :func:`join_salted`. It should be narrow and cheap to count."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return join_salted(df, lookup, key, salt_by, how)


def split_by_keys(
    docs: DataFrame, key: Column, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` without a shuffle into rows whose ``key`` is not in ``candidate_keys``, and all other rows.

    ``candidate_keys`` must have one column, and is counted eagerly. If it is too large to broadcast, the first result
    is empty and the second holds all rows.
    """
    if candidate_keys.count() > MAX_BROADCAST_ROWS:
        return docs.limit(0), docs
    keyed_docs = docs.select(row_struct(docs), key.alias("key"))
    broadcast_keys = broadcast(candidate_keys.toDF("key"))
    unmatched, matched = (
        keyed_docs.join(broadcast_keys, "key", how).select("row.*")
        for how in ("left_anti", "left_semi")
    )
    return unmatched, matched


def drop_unselected(
    docs: DataFrame, row_key: Column, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Like :func:`keep_selected`, but use ``all_keys`` (one per row) to shuffle only duplicate and unselected rows."""
    signed_counts = (
        all_keys.toDF("identity")
        .withColumn("mark", lit(1))
        .union(selected_keys.withColumn("mark", lit(-1)))
    )
    excess_keys = (
        signed_counts.groupBy("identity")
        .agg(F.sum("mark").alias("surplus"))
        .filter("surplus > 0")
    )
    passthrough, candidates = split_by_keys(
        docs, row_key, checkpoint(excess_keys.select("identity"))
    )
    return passthrough.union(keep_selected(candidates, row_key, selected_keys))


def keep_selected(
    docs: DataFrame, row_key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return exactly one row of ``docs`` for each value of the struct ``row_key`` in single-column ``selected_keys``.

    Null struct fields compare as equal. Duplicates are combined map-side before the one shuffle, which the join reuses.
    """
    keyed_docs = docs.select(
        row_struct(docs), row_key.alias("identity"), row_tiebreaker(docs).alias("order")
    )
    deduplicated = keyed_docs.groupBy("identity").agg(
        min_by("row", "order").alias("row")
    )
    return deduplicated.join(
        selected_keys.toDF("identity"), "identity", "left_semi"
    ).select("row.*")
