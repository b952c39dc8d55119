"""Write model predictions together with their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardloom.scratch import new_scratch_path
from wardloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def write_predictions(
    df: DataFrame, metrics: Mapping, name: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``<name>.parquet`` with ``metrics`` in its metadata, and read it back.

    ``output_dir`` defaults to a new path in the shared scratch directory.
    """
    spark = df.sparkSession
    table = StoredTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'output')}/{name}.parquet",
        df.schema,
    )
    table.write(df, lambda folder: {"holdout_quality": metrics})
    log.info("Wrote %s. On held-out rows: %s", table.path, metrics)
    return table.read()
