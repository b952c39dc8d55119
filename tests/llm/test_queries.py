"""Tests for the reports and the pipeline on the sample corpus."""

from collections import Counter, defaultdict
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm import queries, sql
from wardloom.operators.small import create_local_dataframe


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_quality_report(spark, sample_dir, texts):
    report = collect_by_id(queries.quality_report(spark, sample_dir))
    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert {i: row[1:6] for i, row in report.items()} == {
        i: brute_force.quality_counts(text) for i, text in texts.items()
    }
    assert (
        mean(
            report[i].kept == label
            for i, label in labels.items()
            if not report[i].base_failed
        )
        > 0.99
    )


def test_exact_duplicate_report(spark, sample_dir, texts):
    report = queries.exact_duplicate_report(spark, sample_dir)
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[brute_force.lowercase_ascii(text)].append(doc_id)
    groups = [(ids, brute_force.sha256(text)) for text, ids in ids_by_text.items()]
    assert_rows_equal(
        report,
        [
            (i, max(ids), len(ids), i == max(ids), digest)
            for ids, digest in groups
            for i in ids
        ],
    )
    assert_matches_sql(report, sql.EXACT_DUPLICATE_GROUPS, sample_dir)


@pytest.mark.parametrize(
    "query, find",
    [
        (queries.secret_report, brute_force.pattern_secrets),
        (queries.personal_data_report, brute_force.formatted_identifiers),
    ],
)
def test_span_reports(spark, sample_dir, texts, query, find):
    report = collect_by_id(query(spark, sample_dir))
    for doc_id, text in texts.items():
        spans, row = find(text), report[doc_id]
        assert (row.spans, row.base_sha256) == (
            formatted_spans := brute_force.format_spans(spans),
            brute_force.sha256(formatted_spans),
        )
        assert all(
            row[f"n_{kind}"] == count
            for kind, count in Counter(span[0] for span in spans).items()
        )


def test_toxicity_report_on_held_out_documents(spark, large_sample_dir):
    report = collect_by_id(queries.toxicity_report(spark, large_sample_dir))
    labels = {
        i: label
        for i, label in read_column_by_id(large_sample_dir, "labels", "toxic").items()
        if report[i].held_out
    }
    assert mean(report[i].predicted for i, toxic in labels.items() if toxic) > 0.85
    assert mean(report[i].predicted for i, toxic in labels.items() if not toxic) < 0.01


def test_language_report_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    held_out_rows = (
        queries.language_report(spark, sample_dir).filter("held_out").collect()
    )
    assert mean(row.lang_pred == languages[row.doc_id] for row in held_out_rows) > 0.99


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.toxicity_report, 3, 1),
        (queries.language_report, 4, 2),
        (queries.quality_score_report, 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, folds, fold
):
    def compute_scores(corrupt_labels: bool) -> dict:
        (data_dir := tmp_path / str(corrupt_labels)).mkdir()
        for table in ("documents", "labels"):
            rows = [
                row
                for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
                if row["doc_id"] < 400
            ]
            for row in rows:
                if corrupt_labels and brute_force.in_fold(row["doc_id"], folds, fold):
                    row.update(
                        {
                            label_col: int(not row.get(label_col))
                            for label_col in ("toxic", "quality")
                        },
                        lang="xx",
                        source="xx",
                    )
            pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{table}.parquet")
        return collect_by_id(query(spark, str(data_dir)))

    baseline = compute_scores(corrupt_labels=False)
    assert all(
        row.held_out == brute_force.in_fold(doc_id, folds, fold)
        for doc_id, row in baseline.items()
    )
    assert (
        len({row.score for row in baseline.values()}) > 5
        and compute_scores(corrupt_labels=True) == baseline
    )


def test_near_duplicate_report(spark, sample_dir, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.near_duplicate_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]
    assert sorted(queries.near_duplicate_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_mix_report(spark, sample_dir, texts):
    sources = read_column_by_id(sample_dir, "documents", "source")
    source_sizes = Counter()
    for doc_id, text in texts.items():
        source_sizes[sources[doc_id]] += len(brute_force.split_words(text))
    targets = brute_force.mix_targets(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))},
    )
    report = queries.mix_report(spark, sample_dir).collect()
    for source, target in targets.items():
        source_rows = [row for row in report if sources[row.doc_id] == source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((source_sizes[source], target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_token_report(spark, sample_dir, texts):
    def compute_token_summary(text: str) -> tuple:
        token_ids = brute_force.rank_encoder(
            brute_force.rank_file_path()
        ).encode_ordinary(text)
        return (
            len(token_ids),
            brute_force.sha256(",".join(map(str, token_ids))),
            brute_force.sha256(text),
        )

    expected = [
        (doc_id, *compute_token_summary(text)) for doc_id, text in texts.items()
    ]
    assert sorted(queries.token_report(spark, sample_dir).collect()) == sorted(expected)


def test_repeat_report(spark, sample_dir, texts):
    report = collect_by_id(queries.repeat_report(spark, sample_dir))
    for doc_id, spans in brute_force.find_repeated_spans(texts).items():
        n_bytes = len(texts[doc_id].encode())
        deduplicated = brute_force.remove_spans(texts[doc_id], spans)
        assert report[doc_id][1:] == (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )


def test_search_report(spark, sample_dir, texts):
    items = to_tuples(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    expected = brute_force.rank_documents(list(texts.items()), items, top_k=20)
    assert sorted(queries.search_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_quality_score_report_on_held_out_documents(spark, sample_dir):
    report = collect_by_id(queries.quality_score_report(spark, sample_dir))
    labels = {
        i: label
        for i, label in read_column_by_id(sample_dir, "labels", "quality").items()
        if report[i].held_out
    }
    assert mean(report[i].predicted == label for i, label in labels.items()) > 0.97


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 100), "ab"[i % 2]) for i in range(40)]
    noisy_rows = [
        (100 + i, generate_text(i, 100).replace(" ", "### "), "a") for i in range(10)
    ]
    long_text = generate_text("long", 50_000)
    duplicate_rows = [
        (200, clean_rows[0][1].capitalize(), None),
        (201, long_text, "b"),
        (202, f"{long_text} more", "b"),
        clean_rows[1],
    ]
    edge_case_rows = [
        *((300 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, generate_text(None, 100), "a"),
    ]
    docs = with_clashing_columns(
        make_documents(
            spark,
            clean_rows + noisy_rows + duplicate_rows + edge_case_rows,
            "source string",
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [
        (row[0], int(row in clean_rows)) for row in clean_rows[:20] + noisy_rows[:6]
    ]
    create_local_dataframe(spark, label_rows, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    tokenized_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")

    stage_dfs = [
        queries.read_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert filtered_ids == Counter([*range(40), 1, 200, 201, 202, None])
    assert filtered_ids - exact_dedup_ids == Counter(
        [0, 1]
    ) and exact_dedup_ids - near_dedup_ids == Counter([202])
    assert (
        mixed_ids.keys() <= near_dedup_ids.keys()
        and mixed_ids[200] == mixed_ids[None] == 3
    )

    part_files = sorted((tmp_path / "out/source_mixing.parquet").glob("part-*"))
    ordered_rows = [
        row
        for file in part_files
        for row in to_tuples(pq.read_table(file, columns=["doc_id", "text"]))
    ]
    encode = brute_force.rank_encoder(brute_force.rank_file_path()).encode_ordinary
    expected = [
        (position, doc_id, encode(text))
        for position, (doc_id, text) in enumerate(ordered_rows)
    ]
    assert (
        sorted(tokenized_df.select("training_order", "doc_id", "token_ids").collect())
        == expected
    )


def test_training_order_is_null_when_input_is_not_read_from_mix_files(spark, caplog):
    (row,) = queries.tokenize(
        spark, make_documents(spark, [(1, "one two")]), "unused"
    ).collect()
    assert (row.n_tokens, row.training_order) == (
        2,
        None,
    ) and "training_order is null" in caplog.text


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, [], "source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
