"""A log of the deliveries applied to an output version, stored alongside its tables in arrival order."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardloom.concurrency import run_concurrently
from wardloom.operators.compare import row_hash
from wardloom.sources import files
from wardloom.sources.catalog import COLUMNS, get_schema_ddl
from wardloom.sources.drafts import drafting, recover_commit

log = logging.getLogger(__name__)

Delivery = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DeliveryLedger:
    """An append-only delivery log. Each entry is a ``<number>-<name>`` directory of source tables."""

    spark: SparkSession
    path: str

    def entries(self) -> list[str]:
        return list(filter(files.is_data, files.list_names(self.spark, self.path)))

    def keep(self, delivery: Delivery, name: str | None = None) -> str:
        """Store a delivery idempotently and return its ledger entry.

        Two deliveries are duplicates if they have the same rows and either share a ``name`` or are both unnamed.
        Reusing a name for different rows raises ``ValueError``.
        """
        is_named, name = bool(name), name or _content_hash(delivery)
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"{name!r} cannot name a delivery; use letters, digits, dots and dashes."
            )
        entries = self.entries()
        if existing := next(
            (entry for entry in entries if entry.partition("-")[2] == name), None
        ):
            if is_named and _content_hash(delivery) != _content_hash(
                self.read(existing)
            ):
                raise ValueError(
                    f"An earlier delivery with other rows is named {name!r}; give this one another name."
                )
            if existing != entries[-1]:
                log.warning(
                    "%s came again after later deliveries. To apply it anew, give it a new name",
                    existing,
                )
            return existing
        sequence_number = 1 + max(
            (int(entry.partition("-")[0]) for entry in entries), default=0
        )
        entry = f"{sequence_number:06d}-{name}"
        with drafting(self.spark, f"{self.path}/{entry}") as draft:

            def write_table(table: str) -> None:
                df = delivery[table].select(*COLUMNS[table])
                df.hint("rebalance").write.parquet(f"{draft.folder}/{table}.parquet")

            run_concurrently(self.spark, write_table, delivery, max_concurrent=8)
            draft.replace_table()
        return entry

    def read(self, entry: str) -> Delivery:
        folder = f"{self.path}/{entry}"
        recover_commit(self.spark, folder)
        paths = {
            name.removesuffix(".parquet"): f"{folder}/{name}"
            for name in files.list_names(self.spark, folder)
        }
        return {
            table: self.spark.read.schema(get_schema_ddl(table)).parquet(path)
            for table, path in paths.items()
        }


def _content_hash(delivery: Delivery) -> str:
    """Compute an order-independent hash of a delivery's rows, including duplicates."""

    def compute_checksum(table: str) -> DataFrame:
        hash_sum = F.sum(row_hash(COLUMNS[table]).cast("decimal(38,0)"))
        typed_df = delivery[table].select(
            *(col(name).cast(dtype) for name, dtype in COLUMNS[table].items())
        )
        return typed_df.select(lit(table), count("*"), hash_sum)

    checksums = reduce(DataFrame.union, map(compute_checksum, delivery)).collect()
    return hashlib.sha256(
        repr(sorted(tuple(row) for row in checksums if row[1])).encode()
    ).hexdigest()[:16]
