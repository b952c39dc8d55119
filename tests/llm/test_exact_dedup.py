from collections import Counter

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm import groups
from wardloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from wardloom.llm.groups import join_groups

LONG_TEXT = generate_text(0, 300_000)
ROWS = [
    *[(1, "Same"), (2, "same"), (3, "same"), (3, "same"), (None, "same")],
    *[
        (4, None),
        (5, ""),
        (6, "É"),
        (7, "é"),
        (None, "alone"),
        (8, LONG_TEXT + "a"),
        (9, LONG_TEXT + "b"),
    ],
]


def colliding_hash(content):
    return lit(b"always the same")


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_groups_by_exact_content_despite_hash_collisions(spark, content_hash):
    result_df = find_exact_duplicates(
        with_clashing_columns(make_documents(spark, ROWS)), content_hash=content_hash
    )
    assert Counter(row[:4] for row in result_df.collect()) == Counter(
        [
            (1, 1, 1, True),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (3, 2, 4, False),
            (None, 2, 4, False),
        ]
        + [
            (4, 4, 2, True),
            (5, 4, 2, False),
            (None, None, 1, True),
            *((i, i, 1, True) for i in (6, 7, 8, 9)),
        ]
    )


def test_ignore_case_is_ascii_only_and_largest_id_can_be_kept(spark):
    rows_by_id = collect_by_id(
        find_exact_duplicates(
            make_documents(spark, ROWS), keep="largest", ignore_case=True
        )
    )
    assert (
        rows_by_id[1].keep_id,
        rows_by_id[1].group_size,
        rows_by_id[1].text_sha256,
    ) == (3, 5, brute_force.sha256("same"))
    assert rows_by_id[6].kept and rows_by_id[7].kept


@pytest.mark.parametrize(
    ("content_hash", "max_broadcast"),
    [(md5_bytes, 100), (md5_bytes, 0), (colliding_hash, 100)],
)
def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    spark, monkeypatch, content_hash, max_broadcast
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast)
    docs = with_clashing_columns(make_documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(
        docs, keep="largest", ignore_case=True, content_hash=content_hash
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, 6, 7, None, 8, 9]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_skewed_group_is_spread_across_partitions(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    members_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_groups(
        members_df, members_df.groupBy("key").agg(count("*").alias("group_size")), "key"
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.doc_id for row in rows) == list(range(9000))
    assert (
        max(Counter(row.task for row in rows if row.group_size == 3000).values()) < 1500
    )
