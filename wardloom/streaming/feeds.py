"""Read source streams and write derived tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardloom.sources.catalog import get_schema_ddl
from wardloom.sources.reader import require_columns, replace_nan_with_null
from wardloom.sources.stored_table import StoredTable

_SETTINGS_LOCK = Lock()


def read_source_stream(
    spark: SparkSession, table: str, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the source table's declared schema.

    Existing files are checked for missing columns. Files that arrive later are not checked until the next start.
    """
    # A glob with no matches yet is an error for batch reads, but not for streaming reads.
    with suppress(AnalysisException):
        require_columns(spark.read.schema(get_schema_ddl(table)).parquet(folder), table)
    reader = spark.readStream.schema(get_schema_ddl(table))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return replace_nan_with_null(reader.parquet(folder), table)


@dataclass(frozen=True)
class StreamingTable:
    """A stream of ``rows`` written to a table: upserted by ``keys`` if given, otherwise appended.

    Offsets and state are stored in the table's ``_checkpoint`` directory, so restarting with the same path
    resumes from the last run. Replaying a micro-batch is idempotent: the file sink commits each batch
    once, and upserts store full values rather than increments. The file sink does not support rows
    ``aggregated`` without a watermark, so those appends record their batch ID to detect replays.
    """

    rows: DataFrame
    keys: Sequence[str] = ()
    aggregated: bool = False

    def start(
        self, path: str, every: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If omitted, process all available data and stop.

        ``state_partitions`` is fixed permanently on the first start and defaults to the session's shuffle partition
        count. Spark never coalesces state partitions, and each one writes a few files per micro-batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.option(
            "checkpointLocation", f"{path}/_checkpoint"
        ).trigger(**trigger)
        if self.keys or self.aggregated:
            table = self._stored(path)
            table.create_if_missing()
            writer = writer.outputMode("update").foreachBatch(
                partial(self._store, table)
            )
        else:
            writer = writer.outputMode("append").format("parquet").option("path", path)
        with _override_shuffle_partitions(self.rows.sparkSession, state_partitions):
            return writer.start()

    def catch_up(self, path: str, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(path, state_partitions=state_partitions).awaitTermination()

    def read(self, path: str) -> DataFrame:
        """Read the current contents of the table."""
        if self.keys or self.aggregated:
            return self._stored(path).read()
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(path)

    def _stored(self, path: str) -> StoredTable:
        return StoredTable(self.rows.sparkSession, path, self.rows.schema)

    def _store(self, table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. It is evaluated exactly once, even if already written, because that commits its state."""
        if self.keys:
            table.upsert(batch_df, self.keys)
        elif batch_id > table.record().get("batch", -1):
            table.append(batch_df, {"batch": batch_id})
        else:
            batch_df.write.format("noop").mode("append").save()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A query copies the session config on start, so it keeps the value."""
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_count = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_count)
