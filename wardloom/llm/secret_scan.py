"""Detect credentials using three fixed regexes and by tracking constants assigned to sensitive names.

The scan is a single pass with no shuffle. A vectorized prefilter skips texts that cannot contain a secret, and only
the remaining texts are lexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardloom.llm.assignments import (
    ASSIGNMENT_PREFILTER,
    ConstantNode,
    parse_assignments,
    iter_postorder,
)
from wardloom.llm.literals import LiteralStats
from wardloom.llm.texts import map_slices, text_or_empty

# Maps each kind to (regex, capture group to measure, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal")

# Confidence that a name with the given suffix holds a secret. Names are normalized to snake_case before matching.
_SENSITIVE_SUFFIXES = (
    (
        1.0,
        r"pass_?(?:word|wd|phrase|code)|secret|credential|(?:api|access|private|secret|signing|encryption)_?key",
    ),
    (
        0.9,
        r"token|(?:^|_)(?:pwd|pw|psk|jwt|bearer|authorization)|(?:master|license|account|auth|ssh|app)_?key",
    ),
    (0.8, r"(?:^|_)(?:pass|auth|dsn|salt)|conn(?:ection)?_?str(?:ing)?"),
    (0.55, r"(?:^|_)(?:key|signature|cookie|session)"),
)
_QUALIFIER_PATTERN = r"s?(?:_?(?:\d++|value|string|str|text|plain|hex|b64|prod|live|dev|test|old|new))*+$"
_SENSITIVE_NAME_PATTERNS = [
    (weight, re.compile(f"(?:{suffix}){_QUALIFIER_PATTERN}"))
    for weight, suffix in _SENSITIVE_SUFFIXES
]
_WORD_BREAK_PATTERN = re.compile(r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])")
# Every sensitive name contains one of these substrings. "://" covers URLs, which can hold a secret without a name.
_NAME_PREFILTER_PATTERN = "(?i)pass|secret|credential|key|token|pw|psk|jwt|bearer|auth|dsn|salt|conn|signature|cookie|session|://"

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("confidence", pa.float64()),
        ]
    )
)

Span = tuple[str, int, int, float]


def find_secrets(docs: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Add a ``spans`` column of (kind, start, end, confidence), with code point offsets, sorted by start and then kind.

    Spans of :data:`PATTERN_KINDS` cover the full leftmost non-overlapping regex matches that meet the minimum length.
    A ``literal`` is a constant assigned to a sensitive name, directly or through other variables, that no such match
    covers; adjacent or overlapping literals are merged. Null or empty text has no spans, and rows are independent.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        rows = zip(texts, _may_contain_secrets(texts).to_pylist(), strict=True)
        return pa.array(
            [
                (
                    find_secrets_in_text(text.as_py(), min_confidence)
                    if is_candidate
                    else []
                )
                for text, is_candidate in rows
            ],
            _SPANS_TYPE,
        )

    return docs.withColumn(
        "spans", map_slices(scan_batch, text_or_empty(), _SPANS_TYPE)
    )


def find_secrets_in_text(text: str, min_confidence: float = 0.5) -> list[Span]:
    """Return the secret spans in a single text."""
    candidates = sorted(
        [*_find_pattern_matches(text), *_find_sensitive_literals(text, min_confidence)],
        key=_span_sort_key,
    )
    spans, max_match_end = [], 0
    for kind, start, end, confidence in candidates:
        if kind in _PATTERNS:
            max_match_end = max(max_match_end, end)
        if kind in _PATTERNS or end > max_match_end:
            spans.append((kind, start, end, confidence))
    return spans


def _may_contain_secrets(texts: pa.Array) -> pa.Array:
    has_assignment, has_name, has_key = (
        pc.match_substring_regex(texts, pattern)
        for pattern in (
            ASSIGNMENT_PREFILTER,
            _NAME_PREFILTER_PATTERN,
            "AKIA|[0-9a-f]{24}",
        )
    )
    return pc.or_(pc.and_(has_assignment, has_name), has_key)


def _span_sort_key(span: Span) -> tuple[int, int, int]:
    kind, start, end, _ = span
    return start, KINDS.index(kind), end


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span(), 1.0)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )


def _find_sensitive_literals(text: str, min_confidence: float) -> list[Span]:
    """Return each sensitive literal once, with the highest score among the assignments that it flows into."""
    stats_by_node: dict[ConstantNode, LiteralStats] = {}
    summarized_nodes = set()
    reported_nodes = set()
    scored_values = []
    literal_spans = []
    for target, value in parse_assignments(text):
        if sensitivity := _score_name_sensitivity(target):
            for node in iter_postorder(value, summarized_nodes):
                stats_by_node[node] = (
                    LiteralStats.of(text[slice(*node.place)], node.quoted)
                    if node.place
                    else LiteralStats.followed_by(*map(stats_by_node.get, node.parts))
                )
            scored_values.append(
                (sensitivity * stats_by_node[value].plausibility(), value)
            )
    for score, value in sorted(scored_values, key=lambda pair: -pair[0]):
        if score >= min_confidence:
            literal_spans += [
                (*node.place, score)
                for node in iter_postorder(value, reported_nodes)
                if node.place
            ]

    merged_spans: list[Span] = []
    for start, end, score in sorted(literal_spans):
        if merged_spans and start <= merged_spans[-1][2]:
            _, start, prev_end, prev_score = merged_spans.pop()
            end, score = max(end, prev_end), max(score, prev_score)
        merged_spans.append(("literal", start, end, score))
    return merged_spans


def _score_name_sensitivity(name: str) -> float:
    normalized_name = _WORD_BREAK_PATTERN.sub("_", name).lower()
    return next(
        (
            weight
            for weight, pattern in _SENSITIVE_NAME_PATTERNS
            if pattern.search(normalized_name)
        ),
        0.0,
    )
