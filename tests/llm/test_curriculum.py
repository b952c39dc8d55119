import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc, xxhash64

from tests.llm import brute_force
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns
from wardloom.llm.curriculum import (
    Budget,
    assign_schedules,
    build_mix,
    plan_mix,
    with_training_order,
)
from wardloom.operators.small import create_local_dataframe
from wardloom.scratch import checkpoint

DOC_COUNTS_BY_SOURCE = {"Z": 2, "a": 150, "é": 40, None: 12}
ROWS = [
    (1000 * s + i, generate_text((s, i), 5 + i % 20), source)
    for s, (source, n) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for i in range(n)
]
EDGE_CASE_ROWS = [
    (None, "no id here", "a"),
    ROWS[5],
    (9000, None, "a"),
    (9001, " ", "wordless"),
]
WEIGHTS = {"Z": 5.0, "a": 2.0, "é": 1.0, None: 2.0, "wordless": 1.0}


def make_schedules(spark, weights_by_source: dict):
    return create_local_dataframe(
        spark, weights_by_source.items(), "source string, weights array<double>"
    )


@pytest.fixture(scope="module")
def constant_weights(spark):
    return make_schedules(
        spark, {source: [weight] for source, weight in WEIGHTS.items()}
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        make_documents(spark, ROWS + EDGE_CASE_ROWS, "source string")
    )


@pytest.fixture(scope="module")
def plan(docs, constant_weights):
    return plan_mix(docs, constant_weights).collect()


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(
    docs, spark_settings
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    schedules_by_source = dict(assign_schedules(docs, [[5], [2], [1]]).collect())
    assert schedules_by_source == {
        "Z": [5],
        "a": [2],
        "wordless": [1],
        "é": [5],
        None: [2],
    }


def test_redistributes_shortfall_to_other_sources(plan):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.mix_targets(source_sizes, WEIGHTS)
    assert len(plan) == len(ROWS + EDGE_CASE_ROWS)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((source_sizes[row.source], targets[row.source]))
        for row in plan
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 12 for source in source_sizes
    )
    assert all(
        sampled_sizes[source] == 3 * source_sizes[source] for source in ("Z", None)
    )


def test_repeat_counts_are_balanced_within_each_source(plan):
    repeat_counts = defaultdict(set)
    for row in plan:
        repeat_counts[row.source, row.size > 0].add(len(row.positions))
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 3
        for counts in repeat_counts.values()
    )
    assert repeat_counts["a", False] == {0}


def test_mix_follows_plan_order_regardless_of_partitioning(
    docs, constant_weights, plan
):
    mix_df = build_mix(docs.repartition(5), constant_weights)
    planned_order = sorted(
        ((position, row.doc_id) for row in plan for position in row.positions),
        key=lambda entry: entry[0],
    )
    assert mix_df.dtypes == docs.dtypes
    assert [row.doc_id for row in mix_df.collect()] == [
        doc_id for _, doc_id in planned_order
    ]


def test_training_order_survives_parquet_round_trip(spark, tmp_path):
    rows = [(i, generate_text(i, i)) for i in range(100)]
    ordered_df = with_clashing_columns(make_documents(spark, rows))
    ordered_df.write.parquet(str(tmp_path / "mix"))
    reloaded_df = spark.read.parquet(str(tmp_path / "mix"))
    numbered_rows = with_training_order(reloaded_df).orderBy("training_order").collect()
    assert [(row.training_order, row[:2]) for row in numbered_rows] == list(
        enumerate(rows)
    )

    reloaded_df.createOrReplaceTempView("written_mix")
    for unsupported_df in (
        ordered_df,
        spark.table("written_mix"),
        checkpoint(reloaded_df),
    ):
        with pytest.raises(ValueError, match="order of this mix is unknown"):
            with_training_order(unsupported_df)


def test_breaks_position_ties_by_hash_and_can_output_position_column(spark):
    rows = [(i, "word " * (300_000 if i < 2 else 0), "ab"[i % 2]) for i in range(4)]
    tied_docs = make_documents(spark, rows, "source string")
    equal_weights = make_schedules(spark, {"a": [1.0], "b": [1.0]})
    assert [row.taken for row in plan_mix(tied_docs, equal_weights).collect()] == [
        300_000,
        300_000,
        0,
        0,
    ]
    hash_ordered_rows = (
        tied_docs.filter("doc_id < 2").orderBy(xxhash64(*tied_docs.columns)).collect()
    )
    for input_df in (tied_docs, tied_docs.orderBy(desc("doc_id"))):
        assert build_mix(input_df, equal_weights, position_column="due").collect() == [
            (*row, 0.5) for row in hash_ordered_rows
        ]


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicate_rows_are_spread_evenly_through_mix_regardless_of_partitioning(
    spark, shared_id
):
    rows = [(shared_id, "again", "a")] * 400 + [
        (i, "other", "a") for i in range(100, 900)
    ]
    docs = make_documents(spark, rows, "source string")
    schedules = make_schedules(spark, {"a": [1.0]})
    texts = [row.text for row in build_mix(docs, schedules).collect()]
    assert Counter(texts) == {"again": 400, "other": 800}
    assert all(
        70 <= texts[start : start + 300].count("again") <= 130
        for start in range(0, 1200, 300)
    )
    assert [
        row.text for row in build_mix(docs.repartition(7), schedules).collect()
    ] == texts


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    weights_by_source = {
        "rising": [0.0, 2.0],
        "flat": [1.0],
        "late": [0.0, 0.0, 4.0],
        "early": [4.0, 0.0, 0.0],
    }
    inverse_cdfs = {
        "rising": math.sqrt,
        "flat": lambda p: p,
        "late": lambda p: (1 + math.sqrt(p)) / 2,
        "early": lambda p: (1 - math.sqrt(1 - p)) / 2,
    }
    rows = [
        (i, "word", source)
        for source in [*weights_by_source, "unscheduled"]
        for i in range(100)
    ]
    plan = plan_mix(
        make_documents(spark, rows, "source string"),
        make_schedules(spark, weights_by_source),
        Budget(share=0.8),
    ).collect()
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [
            position
            for row in plan
            if row.source == source
            for position in row.positions
        ]
        assert positions == pytest.approx(
            [inverse_cdf((i + 0.5) / 100) for i in range(100)]
        )
    assert {row.taken for row in plan if row.source == "unscheduled"} == {0}


def test_empty_input(spark):
    empty_df = make_documents(spark, [], "source string")
    assert plan_mix(empty_df, assign_schedules(empty_df, [[1]])).isEmpty()
