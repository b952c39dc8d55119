"""Tests for approximate and iterative jobs with no SQL equivalent, checked against exact results computed locally."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal, to_tuples, run_sql
from tests.hospital import to_dataframe
from wardloom.analysis.pathways import care_unit_outcome_probabilities
from wardloom.discovery.sketches import (
    approx_frequent_chart_texts,
    approx_item_quantiles,
    approx_item_reach,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, source_dir):
    query = "SELECT itemid, list(valuenum ORDER BY valuenum) FROM chartevents WHERE valuenum IS NOT NULL GROUP BY 1"
    values_by_item = dict(to_tuples(run_sql(query, source_dir)))
    estimates = to_tuples(approx_item_quantiles(spark, source_dir))
    assert {row[:2] for row in estimates} == {
        (item_id, len(values)) for item_id, values in values_by_item.items()
    }
    for item_id, count, *quantiles in estimates:
        for q, estimate in zip((0.005, 0.5, 0.995), quantiles, strict=True):
            ranks = 1 + np.flatnonzero(np.array(values_by_item[item_id]) == estimate)
            assert abs(ranks - q * count).min() <= 0.001 * count + 1


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, source_dir):
    query = " UNION ALL ".join(
        f"SELECT '{table}', itemid, count(*), count(DISTINCT subject_id), count(DISTINCT hadm_id)"
        f" FROM {table} GROUP BY itemid"
        for table in ("chartevents", "labevents")
    )
    assert_rows_equal(
        approx_item_reach(spark, source_dir), to_tuples(run_sql(query, source_dir))
    )


def test_approx_distinct_counts_are_close_at_high_cardinality_and_ignore_duplicates(
    spark, tmp_path
):
    def estimate_counts(copies: int) -> list[tuple]:
        data_dir = tmp_path / str(copies)
        range_df = spark.range(200_000 * copies, numPartitions=copies + 1)
        ids_df = range_df.selectExpr("id % 200000 AS subject_id", "7L AS itemid")
        tables = {
            "chartevents": ids_df.selectExpr("*", "subject_id DIV 4 AS hadm_id"),
            "labevents": ids_df,
        }
        for table, events_df in tables.items():
            full_schema_df = to_dataframe(spark, table, []).unionByName(
                events_df, allowMissingColumns=True
            )
            full_schema_df.write.parquet(str(data_dir / f"{table}.parquet"))
        return sorted(
            to_tuples(
                approx_item_reach(spark, str(data_dir)).drop(
                    "source_table", "itemid", "event_count"
                )
            )
        )

    expected = [(200_000, 0), (200_000, 50_000)]
    assert (
        estimate_counts(copies=3)
        == estimate_counts(copies=1)
        == [pytest.approx(row, rel=0.03) for row in expected]
    )


def test_frequent_texts_are_found_with_counts_within_error_bound(spark, source_dir):
    query = (
        "SELECT itemid, value FROM chartevents WHERE valuenum IS NULL AND value <> ''"
    )
    exact_counts = Counter(to_tuples(run_sql(query, source_dir)))
    max_error = exact_counts.total() / 1000
    frequent_texts = to_tuples(approx_frequent_chart_texts(spark, source_dir))
    assert {pair for pair, count in exact_counts.items() if count >= 2 * max_error} <= {
        row[:2] for row in frequent_texts
    }
    for item_id, text, estimate, total in frequent_texts:
        assert (
            total == exact_counts.total()
            and abs(estimate - exact_counts[item_id, text])
            <= max_error
            <= exact_counts[item_id, text]
        )


def test_death_probabilities_match_iterated_markov_chain(spark, source_dir):
    def read_rows(table: str) -> list[dict]:
        return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()

    died = {
        row["hadm_id"]: row["deathtime"] is not None for row in read_rows("admissions")
    }
    valid_transfers = [
        row
        for row in read_rows("transfers")
        if None not in (row["careunit"], row["intime"])
    ]
    visits = [row for row in valid_transfers if row["hadm_id"] in died]
    paths = defaultdict(list)
    transitions = defaultdict(Counter)
    for visit in sorted(visits, key=lambda row: (row["intime"], row["transfer_id"])):
        paths[visit["hadm_id"]].append(visit["careunit"])
    for hadm_id, path in paths.items():
        for unit, destination in zip(path, [*path[1:], died[hadm_id]], strict=True):
            transitions[unit][destination] += 1

    death_prob = defaultdict(float, {True: 1.0})
    for _ in range(2000):
        for unit, counts in transitions.items():
            death_prob[unit] = (
                sum(death_prob[destination] * n for destination, n in counts.items())
                / counts.total()
            )
    expected = [
        (unit, counts.total(), counts[True], death_prob[unit])
        for unit, counts in transitions.items()
    ]
    assert_rows_equal(care_unit_outcome_probabilities(spark, source_dir), expected)
