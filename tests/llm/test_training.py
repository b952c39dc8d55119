from pyspark.sql.functions import xxhash64

from tests.llm import brute_force
from wardloom.llm.training import in_fold, sample_labelled_docs


def test_assigns_folds_by_crc_of_doc_id(spark):
    ids_df = spark.range(-50, 50).toDF("doc_id")
    assert [row.doc_id for row in ids_df.filter(in_fold(4, 2)).collect()] == [
        doc_id for doc_id in range(-50, 50) if brute_force.in_fold(doc_id, 4, 2)
    ]


def test_samples_all_labelled_docs_in_shard_up_to_max_docs(spark):
    labels_df = spark.range(200_000).selectExpr("id AS doc_id", "id % 2 AS quality")
    shard_df = spark.range(0, 200_000, 100).selectExpr("id AS doc_id", "'text' AS text")
    assert (
        sample_labelled_docs(shard_df, labels_df, "quality", max_docs=5000).count()
        == 2000
    )
    lowest_hash_rows = shard_df.orderBy(xxhash64("doc_id")).select("doc_id").take(300)
    assert sorted(
        sample_labelled_docs(shard_df, labels_df, "quality", max_docs=300)
        .select("doc_id")
        .collect()
    ) == sorted(lowest_hash_rows)
