"""From raw documents to token ids in training order: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage except the last
preserves its input columns. Handling of nulls, empty texts and duplicate rows is documented on each stage's operator
in ``wardloom.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardloom.llm import queries
from wardloom.scratch import new_scratch_path
from wardloom.session import build_session

STAGES = [
    ("quality_rules", queries.filter_quality),
    ("exact_dedup", queries.filter_exact_copies),
    ("simhash_near_dedup", queries.filter_near_copies),
    ("source_mixing", queries.mix_sources),
    ("byte_bpe", queries.tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written to ``<output_dir>/<name>.parquet``, which must not exist yet, and read back by the next one,
    so losing an executor does not recompute earlier stages. ``output_dir`` defaults to a new directory under the
    session's shared scratch directory.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}.parquet")
        docs = queries.read_table(spark, output_root, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir", help="holds the tables documents and labels")
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    tokens = run_pipeline(build_session(), arguments.corpus_dir, arguments.output_dir)
    tokens.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
