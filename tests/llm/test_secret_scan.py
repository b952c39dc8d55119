"""All credentials in this file are fake test data."""

import random
import string
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    is_single_python_pass,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm.literals import LiteralStats
from wardloom.llm.secret_scan import find_secrets, find_secrets_in_text


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[start:end]
        for kind, start, end, _ in find_secrets_in_text(text)
        if kind == "literal"
    ]


SECRET_EXAMPLES = [
    'db_pass = "m4de!up#1"',
    "const clientSecret = 'm4de!up#1';",
    '{"private_key": "m4de!up#1", "user": "somebody1"}',
    "db:\n  pwd: m4de!up#1\n  host: db01.example.org",
    "export SIGNING_KEY_PROD=m4de!up#1",
    'accessKey := "m4de!up#1"',
    "'passphrase' => 'm4de!up#1',",
    'settings["AUTH"] = "m4de!up#1"',
    'credentials: str = "m4de!up#1"',
    '#define WIFI_PSK "m4de!up#1"',
    "ENV DB_PWD m4de!up#1",
    "login --user somebody1 --passphrase m4de!up#1",
    "<password>m4de!up#1</password>",
    'properties.put("db.password", "m4de!up#1");',
    'source.setPassword("m4de!up#1");',
    'connect(host="db01.example.org", passwd="m4de!up#1")',
    'url = "Server=db01;Pwd=m4de!up#1;Timeout=30"',
    'url = "postgres://somebody1:m4de!up#1@db01.example.org:5432/app"',
    "Authorization: Bearer m4de!up#1",
    'private_key = """m4de!up#1"""',
    'first = "m4de!up#1"\nsecond = first\nself.password = second',
    'X=m4de!up#1\nDB_PWD="${X}"',
    'pwd =\n    "m4de!up#1"',
    "pwd:\n  m4de!up#1\nuser: somebody1",
    'pwd = \\\n    "m4de!up#1"',
    'pwd = (\n    "m4de!up#1"\n)',
    "tls:\n  private_key: |\n    m4de!up#1\n  port: 8443",
    "options: pwd=m4de!up#1",
    '"auth":\n  "pwd": "m4de!up#1"\n  "user": "somebody1"',
    "opts=" + "".join(f"k{i}=v{i}|" for i in range(20)) + "pwd=m4de!up#1",
    f'pwd{" " * 130}= "m4de!up#1"',
    f'{"long_" * 30}password = "m4de!up#1"',
    f"postgres://{'user' * 30}:m4de!up#1@db01.example.org",
]


@pytest.mark.parametrize("code", SECRET_EXAMPLES)
def test_detects_literal_assigned_to_sensitive_name(code):
    assert find_literal_secrets(code) == ["m4de!up#1"]
    assert find_secrets_in_text(
        f"{code}\n{generate_text(0, 2000)}"
    ) == find_secrets_in_text(code)


@pytest.mark.parametrize(
    "padding", ["a" * 200, "a" * 256, "x" * 300, "a" * 1_000_000], ids=len
)
def test_scores_long_literals_without_truncation(padding):
    secret = padding + "m4de!up#1Zq8%Lw2&Rv5"
    assert find_literal_secrets(f'pwd = "{secret}"') == [secret]
    assert find_literal_secrets(f'pwd = "{padding}"') == []


def test_nested_yaml_block_scalar_ends_at_dedent():
    pem_block = "-----BEGIN MADE UP-----\n      bTRkZSF1cCMx\n\n      -----END"
    assert find_literal_secrets(
        f"config: |\n  tls:\n    ssh_key: |-\n      {pem_block}\n    port: 8443\nend: 1"
    ) == [pem_block]


def test_value_containing_assignments_is_single_literal():
    assert find_literal_secrets("pwd=m4de!a=up#b=1 user=somebody1") == ["m4de!a=up#b=1"]


@given(st.text("ab1 é#", max_size=20), st.text("ab1 é#", max_size=20))
@settings(deadline=None, database=None)
def test_merged_stats_match_stats_of_concatenated_text(first, second):
    merged = LiteralStats.of(first, True).followed_by(LiteralStats.of(second, True))
    expected = LiteralStats.of(first + second, True)
    assert merged.length == expected.length and merged.byte_shares == pytest.approx(
        expected.byte_shares, abs=1e-6
    )


def test_traces_concatenation_to_source_literals():
    assert find_literal_secrets(
        'a = "m4d"\nb = "e!u"\nother = "harmless1"\npwd = a + b + "p#1"'
    ) == ["m4d", "e!u", "p#1"]
    assert find_literal_secrets('pwd = (\n    "m4d"\n    "e!u" +\n    "p#1"\n)') == [
        "m4d",
        "e!u",
        "p#1",
    ]
    assert find_literal_secrets('a = "m4"\n' + "a = a + a\n" * 5000 + "pwd = a") == [
        "m4"
    ]


NON_SECRET_EXAMPLES = [
    'title = "m4de!up#1"',
    'password_hint = "m4de!up#1"',
    'bypass = "m4de!up#1"',
    'if pwd == "m4de!up#1":',
    'a = "m4de!up#1"\na = load()\npwd = a',
    'pwd = os.environ["DB_PWD_2"]',
    'pwd = "${UNSET_1}"',
    'pwd = "<your password>"',
    'pwd = "********"',
    "see https://example.org:8443/m4de@up",
    "The secret: patience, and the key: practice.",
    "DB_PWD=\nDB_HOST=db01.example.org",
    "credentials:\n  region: made-up-1",
    'signing_key = "your-long-and-random-signing-key-goes-here"',
]


@pytest.mark.parametrize("code", NON_SECRET_EXAMPLES)
def test_ignores_non_secret_assignments(code):
    assert find_literal_secrets(code) == []


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a=",
            'pwd="',
            "pwd = pwd + pwd\n",
            "(",
            f"{'a' * 100:127}?:",
            "token ",
            "x=${",
            "pwd=",
            "--a",
        ],
        *[
            "pwd=a + ",
            "pwd=${pwd}",
            "://a:",
            "setA(",
            "a=(",
            "pwd='\\",
            "key1",
            "1",
            " ",
            "\n",
            "a: |\n",
            '"a" ',
        ],
    ],
)
def test_scans_adversarial_input_in_linear_time_without_missing_secrets(unit):
    start_time = time.process_time()
    detected = find_literal_secrets(
        'pwd = "m4de!up#1"\n'
        + unit * (200_000 // len(unit))
        + '=;\npassphrase = "m4de!up#2"'
    )
    assert time.process_time() - start_time < 30
    assert (detected[0], detected[-1]) == ("m4de!up#1", "m4de!up#2")


def test_precision_and_recall_on_injected_secrets(spark, record_property):
    rng = random.Random(0)
    texts = []
    injected_spans = set()
    for doc_id in range(2000):
        secret = "".join(
            rng.choices(
                string.ascii_letters + string.digits + "!#_-", k=rng.randint(8, 40)
            )
        )
        snippet = rng.choice(
            SECRET_EXAMPLES if doc_id % 2 else NON_SECRET_EXAMPLES
        ).replace("m4de!up#1", secret)
        texts.append(
            f"{generate_text(doc_id, 50)}\n{snippet}\n{generate_text(-doc_id, 50)}"
        )
        if doc_id % 2:
            injected_spans.add(
                (doc_id, start := texts[-1].index(secret), start + len(secret))
            )
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_secrets(make_documents(spark, enumerate(texts))).collect()
    }
    literal_spans = {
        (i, span.start, span.end)
        for i, spans in spans_by_id.items()
        for span in spans
        if span.kind == "literal"
    }
    covered = [
        any(span.start <= start and end <= span.end for span in spans_by_id[i])
        for i, start, end in injected_spans
    ]
    record_property(
        "precision",
        precision := len(literal_spans & injected_spans) / len(literal_spans),
    )
    record_property("recall", recall := sum(covered) / len(injected_spans))
    assert precision >= 0.98 and recall >= 0.97


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        "token",
        "API_KEY",
        "paſsword",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "c",
        "é😀",
        "\n",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
        generate_text(0, 300_000) + "f" * 24,
    ]
    rows = [*enumerate(texts), (None, texts[20]), (20, texts[20])]
    spans_df = find_secrets(with_clashing_columns(make_documents(spark, rows))).select(
        "spans"
    )
    spans = [
        [span[:3] for span in row.spans if span.kind != "literal"]
        for row in spans_df.collect()
    ]
    assert spans == [brute_force.pattern_secrets(text) for _, text in rows]
    assert {kind for row in spans for kind, _, _ in row} == {"assign", "access", "hex"}
    assert is_single_python_pass(spans_df)


def test_find_secrets_returns_code_point_offsets(spark):
    (row,) = find_secrets(
        make_documents(spark, [(1, '😀 pwd = "m4de!up#1"')])
    ).collect()
    assert [span[:3] for span in row.spans] == [("literal", 9, 18)]
    assert find_secrets(make_documents(spark, [])).isEmpty()
