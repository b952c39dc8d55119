"""Collect data quality metrics while a table is written, without failing on bad rows or reading the data twice."""

from __future__ import annotations

from contextlib import suppress
from threading import Thread
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


class _ObservedMetrics(NamedTuple):
    rows: DataFrame
    aggregates: list[Column]
    observation: Observation


class MetricsCollector:
    """Collect row counts for a table builder using Spark observations. Retried tasks may double-count rows."""

    def __init__(self, enabled: bool = True):
        self._enabled = enabled
        self._counts: list[_ObservedMetrics] = []

    def count(self, df: DataFrame, **conditions: str) -> DataFrame:
        """Register a named count metric for each SQL condition and return the DataFrame with its rows unchanged."""
        if not self._enabled:
            return df
        aggregates = [
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ]
        self._counts.append(metrics := _ObservedMetrics(df, aggregates, Observation()))
        return df.observe(metrics.observation, *aggregates)

    def totals(self, patience: float = 10) -> dict[str, int]:
        """Return all counts by metric name. Call this after running an action on the built table.

        Spark reports no metrics for plan branches pruned as empty, and may drop metric events under heavy load.
        Metrics not received within ``patience`` seconds are therefore computed with a separate query.
        """
        reported_metrics: dict[int, dict[str, int]] = {}

        def fetch_observations() -> None:
            for index, metrics in enumerate(self._counts):
                with suppress(Py4JJavaError):
                    reported_metrics[index] = metrics.observation.get

        fetch_thread = Thread(target=fetch_observations, daemon=True)
        fetch_thread.start()
        fetch_thread.join(patience)
        totals = {}
        for index, metrics in enumerate(self._counts):
            totals |= (
                reported_metrics.get(index)
                or metrics.rows.agg(*metrics.aggregates).first().asDict()
            )
        return totals


NOOP_METRICS = MetricsCollector(enabled=False)
