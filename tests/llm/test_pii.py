"""All names, addresses and numbers in this file are synthetic test data."""

import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.pii import SEED_KINDS, find_pii
from wardloom.operators.small import create_local_dataframe

SEED_TEXTS = [f"Please ring +1 555 010 {1000 + i} now" for i in range(12)]
SECOND_ROUND_TEXTS = [
    text
    for i in range(6)
    for text in (f"Please ring 555-01{i}-2000", f"Pager: 555-01{i}-2000")
]


def find_learned_pii(spark, texts: list[str], **options) -> set[tuple[str, str]]:
    rows = find_pii(make_documents(spark, enumerate(texts)), **options).collect()
    spans = (
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if span.kind not in SEED_KINDS
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_formatted_identifiers_match_brute_force(spark):
    fragments = [
        *"a@. -(😀_\n",
        "@b.c",
        "+1",
        "255",
        "256",
        ".0.0",
        "007",
        "4111 1111",
        "0000",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(600)),
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8",
    ]
    rows = [*enumerate(texts), (None, texts[30]), (30, texts[30])]
    result_rows = find_pii(
        with_clashing_columns(make_documents(spark, rows)), iterations=1
    ).collect()
    spans = Counter(
        (row.doc_id, *(span[:3] for span in row.spans if span.kind in SEED_KINDS))
        for row in result_rows
    )
    assert spans == Counter(
        (doc_id, *brute_force.formatted_identifiers(text)) for doc_id, text in rows
    )
    assert {span[0] for row in spans for span in row[1:]} == set(SEED_KINDS)


def test_long_repetitive_prefix_does_not_overflow_matcher_or_hide_later_matches(spark):
    prefixes = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a." * 150_000,
        "1.1.1.999, " * 20_000,
        "é" * 300_000,
    ]
    rows_by_id = collect_by_id(
        find_pii(
            make_documents(
                spark, enumerate(f"{prefix}; jo@example.org" for prefix in prefixes)
            )
        )
    )
    assert [
        [span[:3] for span in rows_by_id[i].spans] for i in range(len(prefixes))
    ] == [[("email", len(prefix) + 2, len(prefix) + 16)] for prefix in prefixes]


def test_bootstrapping_learns_new_formats_then_new_contexts(spark):
    email_texts = [
        *(f"write to user{i}@example.org" for i in range(6)),
        "Write to: jo(at)example(dot)org",
    ]
    unrelated_texts = [
        "order 555-099-0000",
        "write to 555-098-0000",
        "Please ring 4111 1111 1111 1112",
    ]
    texts = [
        *SEED_TEXTS * 2,
        *(f"Please ring +44 20 7946 0{i:03}" for i in range(20)),
        *SECOND_ROUND_TEXTS,
        *email_texts,
        *unrelated_texts,
    ]
    texts.append("pager (555) 077-3000")
    first_iteration_pii = {("likely_phone", f"555-01{i}-2000") for i in range(6)} | {
        ("likely_email", "jo(at)example(dot)org")
    }
    assert find_learned_pii(spark, texts, iterations=1) == first_iteration_pii
    assert find_learned_pii(spark, texts, iterations=2) == first_iteration_pii | {
        ("likely_phone", "(555) 077-3000")
    }


def test_contexts_with_one_distinct_seed_or_mixed_kinds_are_not_trusted(spark):
    mixed_kind_texts = [
        text
        for i in range(10)
        for text in (f"see +1 555 010 100{i}", f"see 10.0.0.{i}")
    ]
    assert (
        find_learned_pii(
            spark,
            [
                *SEED_TEXTS[:1] * 500,
                "Please ring 555-011-2000",
                *mixed_kind_texts,
                "see 555-012-2000",
            ],
        )
        == set()
    )


def test_trusted_context_rejects_other_format_families_and_shapes_common_in_other_contexts(
    spark,
):
    email_texts = [f"write to user{i}@example.org" for i in range(12)]
    non_phone_texts = [
        f"Please ring {text}"
        for text in ("2024-01-15", "15.01.2024 10:30", "20240115", "1234567.89")
    ]
    order_texts = [
        *(f"order {8_800_000_000 + i}" for i in range(60)),
        "Please ring 8800000099",
    ]
    texts = [
        *SEED_TEXTS,
        *email_texts,
        *non_phone_texts,
        *order_texts,
        "write to version2.0",
        "Please ring 555-0100",
    ]
    assert find_learned_pii(spark, texts) == {("likely_phone", "555-0100")}


def test_precision_and_recall_on_synthetic_identifiers_with_custom_seed_kind(
    spark, record_property
):
    rng = random.Random(0)

    def generate_identifier(*templates: str) -> str:
        placeholders = {"#": "0123456789", "?": "bdfghklmnprs"}
        return "".join(
            rng.choice(placeholders.get(char, char)) for char in rng.choice(templates)
        )

    # Each kind maps to (seed templates, other templates, contexts). No seed appears in the last context.
    specs_by_kind = {
        "phone": (
            ["+1 555 ### ####"],
            ["555-###-####", "(555) ###-####"],
            ["call me", "phone:", "contact", "pager"],
        ),
        "email": (
            ["?????@example.org"],
            ["?????(at)example(dot)org"],
            ["write to", "mail:", "contact", "copy in"],
        ),
        "record": (
            ["MRN-#######"],
            ["MRN-#######", "H##-#####"],
            ["record number", "chart", "see file", "wristband"],
        ),
    }
    texts, expected_pii, seed_rows = [], set(), [(None, "record"), ("MRN-0", None)]
    for kind, (seed_templates, other_templates, contexts) in specs_by_kind.items():
        known, unseen = [generate_identifier(*seed_templates) for _ in range(150)], [
            generate_identifier(*other_templates) for _ in range(100)
        ]
        seed_rows += [(identifier, kind) for identifier in known if kind == "record"]
        expected_pii |= {(f"likely_{kind}", identifier) for identifier in unseen}
        hard_negatives = [
            generate_identifier("201#-11-1#", "version#.#", "#######.##", "88########")
            for _ in range(20)
        ]
        texts += [
            f"{rng.choice(contexts[:-1])} {identifier}"
            for identifier in known + unseen[:85] + hard_negatives
        ]
        texts += [
            f"{contexts[-1]} {identifier}" for identifier in unseen[60:95]
        ] + unseen[95:]
    texts += [f"invoice {generate_identifier('88########')}" for _ in range(300)]
    texts = [
        f"{generate_text(i, 8)} {text} {generate_text(-i, 8)}"
        for i, text in enumerate(texts)
    ]

    detected_pii = find_learned_pii(
        spark,
        texts,
        seeds=create_local_dataframe(
            spark, seed_rows, "identifier string, kind string"
        ),
    )
    seeded_pii = {(f"likely_{kind}", identifier) for identifier, kind in seed_rows[2:]}
    record_property(
        "precision",
        precision := len(detected_pii & expected_pii) / len(detected_pii - seeded_pii),
    )
    record_property(
        "recall", recall := len(detected_pii & expected_pii) / len(expected_pii)
    )
    assert seeded_pii <= detected_pii and precision >= 0.98 and recall >= 0.9


def test_empty_input(spark):
    assert find_pii(make_documents(spark, [])).isEmpty()
