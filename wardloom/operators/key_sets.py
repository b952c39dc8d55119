"""Filter rows by a key set of any size, using null-safe semi and anti joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.spreading import has_skewed_key, estimate_partition_count

# Number of keys per task: the broadcast threshold, and the target partition size for larger key sets.
TASK_KEYS = 1_000_000

_COMPOSITE_KEY_COL = "_whole_key"


@dataclass(frozen=True)
class KeySet:
    """A narrow DataFrame of ``keys`` that is cheap to re-read, and its row count."""

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> KeySet:
        return cls(keys_df, keys_df.count())

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast a small key set; otherwise use a shuffle hash join sized to the keys, which avoids sorting ``df``.

        Spark chooses the join strategy if the keys need a cast or a skewed key has to be split.
        """
        key_cols = self.keys.columns
        if self.size <= TASK_KEYS:
            return join_group_aggregates(df, broadcast(self.keys), key_cols, how)
        if df.select(*key_cols).dtypes != self.keys.dtypes or has_skewed_key(
            df, key_cols
        ):
            return join_group_aggregates(df, self.keys, key_cols, how)
        # Spark co-partitions the rows with the keys only if the keys have at least the session's partition count.
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            math.ceil(self.size / TASK_KEYS),
            estimate_partition_count(df),
            shuffle_partitions,
        )
        # Nulls inside structs compare equal, and unlike ``<=>`` a plain equality reuses the shuffle of the keys.
        partitioned_keys_df = self.keys.select(
            struct(*key_cols).alias(_COMPOSITE_KEY_COL)
        ).repartition(num_partitions, _COMPOSITE_KEY_COL)
        return df.join(
            partitioned_keys_df.hint("shuffle_hash"),
            struct(*key_cols) == col(_COMPOSITE_KEY_COL),
            how,
        )
