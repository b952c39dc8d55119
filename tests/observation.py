"""Test helpers for measuring the files a job writes and the rows it scans."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total output rows of its Parquet scans. The plan must not use AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
