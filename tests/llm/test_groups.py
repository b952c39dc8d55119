import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct

from wardloom.llm import groups
from wardloom.llm.components import connected_components
from wardloom.llm.groups import drop_unselected, join_salted, keep_selected

N_ROWS = 30_000


@pytest.fixture
def plain_shuffles(spark_settings):
    """Force shuffle joins, as on large tables, by disabling automatic broadcasts and adaptive query execution."""
    spark_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_spreads_hot_key(
    spark, plain_shuffles, how
):
    skewed_df = spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key", "id"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(skewed_df, lookup_df, "key", salt_by="id", how=how)
    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(lookup_df, "key", how).orderBy("id").collect()
    )
    assert max_partition_size(joined_df) < N_ROWS / 8


def test_large_component_labels_are_spread_across_partitions(spark, plain_shuffles):
    star_edges_df = spark.range(1, N_ROWS, numPartitions=2).selectExpr(
        "0L AS left", "id AS right"
    )
    labels_df = connected_components(star_edges_df, edges_per_task=N_ROWS)
    assert tuple(labels_df.agg(count("*"), count_distinct("label")).first()) == (
        N_ROWS,
        1,
    )
    assert max_partition_size(labels_df.filter("label IS NOT NULL")) < N_ROWS / 8


def test_keep_selected_deduplicates_before_shuffle(spark, plain_shuffles):
    docs = spark.range(N_ROWS).selectExpr(
        "nullif(id % 3, 0) AS doc_id", "'same' AS text"
    )
    row_key = struct("doc_id")
    result_df = keep_selected(
        docs,
        row_key,
        spark.range(2).selectExpr("nullif(id, 0) AS doc_id").select(row_key),
    )
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == [None, 1]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert plan.index("Join") < plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_drop_unselected_keeps_each_selected_row_once(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast)
    docs = spark.range(13).selectExpr("nullif(id % 10, 0) AS doc_id", "'same' AS key")
    row_key = struct("doc_id")
    selected_keys_df = (
        spark.range(0, 10, 2).selectExpr("nullif(id, 0) AS doc_id").select(row_key)
    )
    result_df = drop_unselected(docs, row_key, docs.select(row_key), selected_keys_df)
    assert result_df.orderBy("doc_id").collect() == [
        (doc_id, "same") for doc_id in (None, 2, 4, 6, 8)
    ]
