"""Check that assessment partition counts scale with chart event input size, regardless of spark.sql.shuffle.partitions."""

import re

from tests.comparison import assert_matches_sql
from tests.test_plans import get_executed_plan
from wardloom.operators import spreading
from wardloom.sources.reader import Sources
from wardloom.tables import sql as table_sql
from wardloom.tables.assessments import patient_assessments_table


def test_shuffle_partition_counts_scale_with_input_size(
    spark, awkward_dir, monkeypatch
):
    min_partitions = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        spreading.files,
        "size_of",
        lambda *_: min_partitions * spreading.TASK_INPUT_BYTES,
    )
    assessments_df = patient_assessments_table(Sources(spark, awkward_dir))
    shuffles = re.findall(
        r"- Exchange hashpartitioning\(.*(?:charttime|_slice).*, (\d+)\), (\w+)",
        get_executed_plan(assessments_df),
    )
    assert [
        (int(num_partitions) >= min_partitions, origin)
        for num_partitions, origin in shuffles
    ] == [(True, "REPARTITION_BY_NUM")] * 5
    assert_matches_sql(assessments_df, table_sql.PATIENT_ASSESSMENTS_SQL, awkward_dir)
