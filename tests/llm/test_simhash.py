import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm import golay
from wardloom.llm.components import connected_components
from wardloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from wardloom.operators.small import create_local_dataframe


def to_signed_int64(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def perturb_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_words_at_hamming_distance_one_share_a_codeword():
    for word in random.Random(0).sample(range(1 << 23), 500):
        counts, indices = golay.find_nearby_codewords(
            np.array([word, *(word ^ 1 << bit for bit in range(23))])
        )
        codewords, *neighbour_codewords = map(
            set, np.split(indices, np.cumsum(counts)[:-1])
        )
        assert 1 <= len(codewords) <= 6 and all(
            codewords & other for other in neighbour_codewords
        )


@pytest.mark.parametrize(
    "fingerprint",
    [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(4))],
)
def test_fingerprints_within_hamming_distance_three_share_an_lsh_key(fingerprint):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    keys, fingerprint_indices = golay.generate_lsh_keys(
        to_signed_int64([fingerprint ^ mask for mask in flip_masks])
    )
    assert len(
        np.unique(fingerprint_indices[np.isin(keys, keys[fingerprint_indices == 0])])
    ) == len(flip_masks)


def test_random_fingerprints_have_few_lsh_key_collisions():
    keys, _ = golay.generate_lsh_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize("max_bucket", [1024, 40])
def test_links_dense_fingerprint_cluster_without_all_pairs_comparison(
    spark, max_bucket
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(0, 7)))
        for _ in range(600)
    }
    fingerprints = to_signed_int64(list(cluster)).tolist()
    edges = link_fingerprints(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_bucket=max_bucket,
    ).collect()
    expected = brute_force.near_duplicate_components(
        dict(zip(fingerprints, fingerprints, strict=True))
    )
    assert brute_force.components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, spark_settings
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    edges = [
        *pairwise(range(300)),
        *((-1, leaf) for leaf in range(1000, 1300)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    edges_df = create_local_dataframe(spark, edges, "left long, right long")
    labels = dict(connected_components(edges_df, edges_per_task=20).collect())
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[node], expected[node]) for node in labels})
        == len(set(labels.values()))
        == 4
    )


def test_fingerprints_and_components_match_brute_force(spark):
    revisions = [generate_text(0, 300)]
    for seed in range(60):
        revisions.append(perturb_text(revisions[-1], seed))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *revisions,
                revisions[0].upper(),
                generate_text(1, 300),
                generate_text(2, 70_000),
            ]
        )
    )
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    rows_by_id = collect_by_id(
        find_near_duplicates(
            with_clashing_columns(make_documents(spark, texts.items()))
        )
    )
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows_by_id.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == brute_force.near_duplicate_components(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(0, 3000)
    other_text = generate_text(1, 50)
    rows = [
        (None, text),
        (7, perturb_text(text, 1)),
        (5, text),
        (5, text),
        (None, other_text),
        (None, other_text),
        (2, None),
        (3, " "),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, text), (None, other_text), (2, None)]
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distances"):
        link_fingerprints(
            create_local_dataframe(spark, [], "fingerprint long"), max_distance=4
        )
