"""Tests that per-task data size stays bounded as the input grows. Size limits are lowered so small tables exceed them."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.observation import get_file_mtimes
from tests.test_plans import get_executed_plan
from wardloom.analysis.sql import HOURLY_VITALS
from wardloom.analysis.vitals import hourly_vitals_wide
from wardloom.operators import key_sets, spreading
from wardloom.operators.compare import diff_rows
from wardloom.operators.lookup import JoinLookup
from wardloom.plans.builds import build_table
from wardloom.plans.cohorts import Criterion, export_cohort
from wardloom.plans.config import RunConfig
from wardloom.plans.outputs import TABLES, OutputFolder
from wardloom.plans.revisions import apply_revision
from wardloom.plans.runner import open_output, run_builds
from wardloom.scratch import spool
from wardloom.sources import clustering
from wardloom.sources.reader import Sources
from wardloom.sources.stored_table import StoredTable
from wardloom.streaming.feeds import StreamingTable
from wardloom.tables import sql as table_sql
from wardloom.tables.labs import labs_table


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Return a function that lowers the task input limit so a DataFrame needs slightly more tasks than there are cores."""

    def lower_task_input_limit(df: DataFrame) -> None:
        input_bytes = sum(
            Path.from_uri(file).stat().st_size for file in df.inputFiles()
        )
        monkeypatch.setattr(
            spreading,
            "TASK_INPUT_BYTES",
            input_bytes // (spark.sparkContext.defaultParallelism + 1),
        )

    return lower_task_input_limit


def has_more_partitions_than_default(df: DataFrame) -> bool:
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM",
        get_executed_plan(df),
    )
    return any(
        int(count) > df.sparkSession.sparkContext.defaultParallelism
        for count in partition_counts
    )


def test_partition_count_scales_with_input_unless_keys_are_skewed(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(spreading, "CROWDED_KEY_ROWS", 1_000)
    small_df, large_df = (
        spool(spark.range(0, 2_000 * n, 1, n).selectExpr("xxhash64(id) AS key"))
        for n in (3, 12)
    )
    assert spreading.repartition_by_keys(large_df, ["key"]) is large_df
    small_tasks(small_df)
    partition_counts = [
        spreading.repartition_by_keys(df, ["key"]).rdd.getNumPartitions()
        for df in (small_df, large_df)
    ]
    assert partition_counts[1] > 3 * partition_counts[0]
    skewed_df = large_df.selectExpr("if(key % 3 = 0, NULL, key) AS key")
    assert spreading.repartition_by_keys(skewed_df, ["key"]) is skewed_df


def test_lookup_avoids_shuffle_when_keys_exceed_pushdown_limit(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    unit_lookup = JoinLookup(spark.range(0, 100, 2), "id", max_pushed_keys=10)
    flagged_df = unit_lookup.flag(
        unit_lookup.restrict(spark.range(200).selectExpr("id DIV 2 AS unit"), "unit"),
        "unit",
        "is_unit",
    )
    assert "hashpartitioning" not in get_executed_plan(flagged_df)
    assert_rows_equal(flagged_df, [(unit, True) for unit in range(0, 100, 2)] * 2)


def test_diff_repartitions_large_inputs(spark, small_tasks):
    old_df, new_df = (
        spool(spark.range(*id_range).selectExpr("nullif(id DIV 2, 0) AS n"))
        for id_range in [(0, 900), (1, 901)]
    )
    small_tasks(old_df)
    diff_df = diff_rows(old_df, new_df)
    assert has_more_partitions_than_default(diff_df)
    assert_rows_equal(diff_df, [(None, 2, 1, "removed"), (450, 0, 1, "added")])


def test_diff_partitions_highly_compressed_inputs_by_in_memory_size(spark):
    # The synthetic notes compress to a few kilobytes in Parquet but take 100 MB in memory per required task.
    n_rows = 10_000 * spark.sparkContext.defaultParallelism
    note_expr = "repeat(string(id DIV 2 % 10), 5000) AS note"
    old_df, new_df = (
        spool(spark.range(n_rows + extra).selectExpr("id DIV 2 AS n", note_expr))
        for extra in (0, 1)
    )
    assert (
        spreading.estimate_partition_count(old_df.union(new_df))
        == spark.sparkContext.defaultParallelism
    )
    diff_df = diff_rows(old_df, new_df)
    assert has_more_partitions_than_default(diff_df)
    assert_rows_equal(diff_df.drop("note"), [(n_rows // 2, 0, 1, "added")])


@pytest.fixture
def small_sorts(monkeypatch):
    """Lower the sort memory limit so that it fits fewer than 4,000 rows of any table."""
    monkeypatch.setattr(clustering, "SORT_BYTES", 250_000)


def is_sorted_in_small_partitions(path: str | Path) -> bool:
    row_counts = [
        pq.read_metadata(file).num_rows for file in get_file_mtimes(Path(path))
    ]
    return max(row_counts) < 5_000 < sum(row_counts)


def test_vitals_sort_is_partitioned_by_in_memory_size(
    spark, sample_dir, tmp_path, small_sorts
):
    output = OutputFolder(spark, str(tmp_path), file_bytes=100_000)
    output.build("vitals", Sources(spark, sample_dir))
    assert is_sorted_in_small_partitions(output.table("vitals").path)
    assert_matches_sql(output.table("vitals").read(), table_sql.VITALS_SQL, sample_dir)


def test_run_builds_sorts_tables_in_small_partitions(
    spark, sample_dir, tmp_path, small_sorts
):
    config = RunConfig(
        sample_dir, str(tmp_path), tables={"vitals": 1}, output_file_bytes=100_000
    )
    run_builds(spark, config)
    assert is_sorted_in_small_partitions(
        open_output(spark, config).table("vitals").path
    )


@pytest.mark.parametrize(
    ("table", "sql", "n_shuffles"),
    [
        ("respiratory_support", table_sql.RESPIRATORY_SUPPORT_SQL, 2),
        ("medication_admin_continuous", table_sql.MEDICATION_ADMIN_CONTINUOUS_SQL, 3),
    ],
    ids=["respiratory", "medications"],
)
def test_every_shuffle_sets_partition_count_for_large_inputs(
    spark, awkward_dir, tmp_path, small_tasks, table, sql, n_shuffles
):
    sources = Sources(spark, awkward_dir)
    output = OutputFolder(spark, str(tmp_path))
    quality_metrics = output.build(table, sources)
    small_tasks(sources[TABLES[table].inputs[0]])
    assert (
        len(
            re.findall(
                r"- Exchange .*REPARTITION_BY_NUM",
                get_executed_plan(TABLES[table].build(sources)),
            )
        )
        == n_shuffles
    )
    assert output.build(table, sources) == quality_metrics
    assert_matches_sql(output.table(table).read(), sql, awkward_dir)


def test_regenerated_table_is_sorted_in_small_partitions(
    spark, sample_dir, tmp_path, small_sorts
):
    sources = Sources(spark, sample_dir)
    output = OutputFolder(spark, str(tmp_path), file_bytes=100_000)
    output.build(
        "vitals",
        sources.with_frames(
            mapping_rows=sources["mapping_rows"].filter("sheet <> 'vitals'")
        ),
    )
    assert apply_revision(output, sources, ["vitals"]).first().action == "regenerated"
    assert is_sorted_in_small_partitions(output.table("vitals").path)


def test_lab_deduplication_is_unchanged_by_repartitioning(
    spark, awkward_dir, small_tasks
):
    sources = Sources(spark, awkward_dir)
    small_tasks(sources["chartevents"])
    labs_df = labs_table(sources)
    assert has_more_partitions_than_default(labs_df)
    assert_matches_sql(labs_df, table_sql.LABS_SQL, awkward_dir)


def test_exported_table_is_sorted_in_small_partitions(
    spark, sample_dir, tmp_path, small_sorts
):
    output, export = (
        OutputFolder(spark, str(tmp_path / name), file_bytes=100_000)
        for name in ("all", "cohort")
    )
    for table in ("hospitalization", "vitals"):
        build_table(spark, sample_dir, table, output.path)
    export_cohort(output, export, [Criterion("all")], ["vitals"])
    assert is_sorted_in_small_partitions(export.table("vitals").path)


def test_resume_sorts_missing_table_in_small_partitions_then_skips_rebuild(
    spark, sample_dir, tmp_path, small_sorts
):
    config = RunConfig(
        sample_dir, str(tmp_path), tables={"labs": 1}, output_file_bytes=80_000
    )
    assert [run_builds(spark, config, resume=True)[0].status for _ in range(2)] == [
        "built",
        "kept",
    ]
    output_files = get_file_mtimes(Path(open_output(spark, config).table("labs").path))
    assert max(pq.read_metadata(file).num_rows for file in output_files) < 1_500


def test_hourly_vitals_are_unchanged_by_repartitioning(spark, awkward_dir, small_tasks):
    small_tasks(Sources(spark, awkward_dir)["chartevents"])
    hourly_df = hourly_vitals_wide(spark, awkward_dir)
    assert (
        has_more_partitions_than_default(hourly_df)
        and get_executed_plan(hourly_df).count("- Exchange ") == 2
    )
    assert_matches_sql(hourly_df, HOURLY_VITALS, awkward_dir)
    assert_matches_sql(
        build_table(spark, awkward_dir, "vitals"), table_sql.VITALS_SQL, awkward_dir
    )


def test_streaming_output_is_sorted_in_small_partitions(spark, tmp_path, small_sorts):
    spark.range(20_000).write.parquet(str(tmp_path / "feed"))
    counts_df = (
        spark.readStream.schema("id bigint")
        .parquet(str(tmp_path / "feed"))
        .groupBy("id")
        .count()
    )
    streaming_table = StreamingTable(counts_df, ["id"])
    path = str(tmp_path / "counts")
    streaming_table.catch_up(path)
    assert is_sorted_in_small_partitions(path)
    assert_rows_equal(streaming_table.read(path), [(key, 1) for key in range(20_000)])


def test_read_avoids_sort_merge_join_when_keys_exceed_broadcast_limit(
    spark, tmp_path, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(-3, 3).selectExpr("nullif(id, 1) AS stay", "id AS n")
    table = StoredTable(spark, str(tmp_path / "counts"), df.schema)
    table.write(df)
    matched_df = table.read(
        spool(spark.range(1_000_001).selectExpr("nullif(id, 1) AS stay"))
    )
    plan = get_executed_plan(matched_df)
    assert (
        "SortMergeJoin" not in plan
        and "AQEShuffleRead" not in plan
        and plan.count("Exchange ") == 2
    )
    assert_rows_equal(matched_df, [(0, 0), (None, 1), (2, 2)])


def test_upsert_with_many_keys_repartitions_and_replaces_only_matching_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_sets, "TASK_KEYS", 2)
    key_exprs = ("nullif(id DIV 3, 5) AS stay", "nullif(id % 3, 0) AS hour")
    n_keys = 2 * spark.sparkContext.defaultParallelism + 10
    old_df, new_df = (
        spark.range(*id_range).selectExpr(*key_exprs, f"{id_range[0]} AS batch")
        for id_range in [(0, 18), (9, 9 + n_keys)]
    )
    table = StoredTable(spark, str(tmp_path / "counts"), old_df.schema)
    table.write(old_df)
    assert has_more_partitions_than_default(table.read(new_df.select("stay", "hour")))
    table.upsert(new_df, ["stay", "hour"])
    assert_rows_equal(
        table.read(),
        [tuple(row) for row in old_df.filter("stay < 3").union(new_df).collect()],
    )
