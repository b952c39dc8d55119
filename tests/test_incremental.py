"""Tests that incrementally updated tables match a full rebuild."""

import random

import pyarrow.parquet as pq
import pytest
from tests.hospital import at, to_dataframe, write_tables
from wardloom.plans.outputs import OutputFolder


def build_output(spark, output_dir, table_name, sources):
    output = OutputFolder(spark, str(output_dir))
    output.build(table_name, sources)
    return output


def test_replaying_older_batch_logs_warning(spark, tmp_path, caplog):
    ledger = OutputFolder(spark, str(tmp_path)).ledger
    first_batch, second_batch = (
        {"transfers": to_dataframe(spark, "transfers", [{"careunit": unit}])}
        for unit in ("Ward", "East ICU")
    )
    entries = [ledger.keep(batch) for batch in (first_batch, first_batch, second_batch)]
    assert "came again" not in caplog.text
    assert (
        ledger.keep(first_batch) == entries[0] and "give it a new name" in caplog.text
    )
