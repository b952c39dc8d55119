"""Brute-force Python reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import regex
import tiktoken
import xxhash

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Span = tuple[str, int, int]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _find_spans(text: str | None, detectors: dict) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def pattern_secrets(text: str | None) -> list[Span]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = {
        "assign": (assign_pattern, lambda match: len(match[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, detectors)


def formatted_identifiers(text: str | None) -> list[Span]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_card_number(match: re.Match) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(get_digits(match)))
        )
        return 12 <= len(get_digits(match)) <= 19 and luhn_sum % 10 == 0

    def is_ipv4_address(match: re.Match) -> bool:
        return all(float(octet) <= 255 for octet in match[0].split("."))

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ipv4_address),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def format_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = split_words(lowercase_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64(' '.join(words[i : i + shingle_words]).encode(), 42).intdigest():064b}"
        for i in starts
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0"
        for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join(bits), 2)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            larger, smaller = sorted(
                (groups[left], groups[right]), key=len, reverse=True
            )
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if a < b and ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def mix_targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[source] for source in uncapped
        )
        targets = {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def rank_file_path(name: str = "byte_bpe_multi_50k.tiktoken") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def rank_encoder(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_repeated_spans(
    texts: dict[int, str | None], window: int = 100
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(substring)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def in_fold(doc_id: int, n_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def language_scores(
    labelled: list[tuple[str | None, str]], texts: list[str | None]
) -> list[tuple[str, float]]:
    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())

    def extract_features(word: str, order: int) -> list[str]:
        ngrams = [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        return [ngram for ngram in ngrams if ngram != " "] if order else [word]

    counts = Counter(
        (order, lang, f)
        for text, lang in labelled
        for w in tokenize(text)
        for order in range(5)
        for f in extract_features(w, order)
    )
    totals = Counter((order, lang) for order, lang, _ in counts.elements())
    probs = {key: count / totals[key[:2]] for key, count in counts.items()}
    floors = [
        min(prob for key, prob in probs.items() if bool(key[0]) == is_ngram) / 2
        for is_ngram in (False, True)
    ]
    languages = sorted({lang for _, lang in totals})
    seen = {(order, f) for order, _, f in counts}

    def log_prob(order: int, lang: str, feature: str) -> float:
        loanword_prob = (
            0
            if order
            else 0.03 * max(probs.get((0, other, feature), 0) for other in languages)
        )
        return math.log(
            max(probs.get((order, lang, feature), floors[order > 0]), loanword_prob)
        )

    def score_word(word: str, lang: str) -> float:
        for order in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, order)
                if (order, feature) in seen
            ]:
                return sum(
                    log_prob(order, lang, feature) for feature in known_features
                ) / len(known_features)
        return 0.0

    def predict_language(words: list[str]) -> tuple[str, float]:
        scores = [
            sum(score_word(word, lang) for word in words) / math.sqrt(len(words))
            for lang in languages
        ]
        return languages[scores.index(max(scores))], 1 / sum(
            math.exp(score - max(scores)) for score in scores
        )

    return [
        predict_language(words) if words else ("und", 0.0)
        for words in map(tokenize, texts)
    ]


def rank_documents(docs: list[tuple], items: list[tuple], top_k: int) -> list[tuple]:
    """Score every item-document pair with BM25 and return each item's top hits as (item id, rank, doc id, score)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text)
        )

    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score_bm25(query_terms: list[str], term_freqs: Counter) -> int:
        length_norm = 100 - 25 + 25 * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in query_terms
            if term in term_freqs
        )

    ranked = []
    for item_id, text in items:
        query_terms = tokenize(text)
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := score_bm25(query_terms, term_freqs)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1)]
    return ranked


def validate_turns(turns: list[tuple]) -> list[tuple]:
    """Sort (turn, role, text) rows and return (role, text, fault) for each. The fault is None for a valid turn."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in turns
    )
    validated_turns, seen = [], set()
    for *_, role, text in rows:
        last_char = "".join(split_words(text))[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        validated_turns.append(
            (
                role,
                text,
                next((name for name, applies in faults.items() if applies), None),
            )
        )
        seen.add((role, text))
    return validated_turns


def _candidate_edits(role: str, text: str, fault: str | None) -> list[tuple]:
    """Return (cost, operation code, resulting turns) for each allowed edit of a turn: delete, keep or relabel."""
    penalty = 3 * (fault == "truncated")
    retaining_edits = [
        (penalty, "K", [(role, text)]),
        *((3 + penalty, "R", [(new_role, text)]) for new_role in ("user", "assistant")),
    ]
    return [(4, "D", []), *([] if fault in ("blank", "duplicate") else retaining_edits)]


_INSERTIONS = [
    (3 * len(roles), "I" * len(roles), [(role, "") for role in roles])
    for roles in (
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    )
]


def _merge_edits(*edits: tuple) -> tuple:
    costs, op_codes, turns = zip(*edits, strict=True)
    return sum(costs), "".join(op_codes), [turn for part in turns for turn in part]


def _role_initials(turns: list[tuple]) -> str:
    return "".join(turn[0][:1] or "?" for turn in turns)


def repair_by_enumeration(validated_turns: list[tuple]) -> tuple:
    """Return (cost, audit, turns) of the cheapest repair by exhaustive search. For very short conversations only."""
    choices = [
        options
        for row in validated_turns
        for options in (_INSERTIONS, _candidate_edits(*row))
    ]
    repairs = (_merge_edits(*edits) for edits in product(*choices, _INSERTIONS))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def repair(validated_turns: list[tuple]) -> tuple:
    """Return the same result as ``repair_by_enumeration`` for conversations of any length.

    Uses dynamic programming, keeping only the cheapest valid prefix for each final role.
    """
    prefixes = [(0, "", [])]
    for row in validated_turns:
        candidates = (
            _merge_edits(*edits)
            for edits in product(prefixes, _INSERTIONS, _candidate_edits(*row))
        )
        with_roles = (
            (_role_initials(prefix[2]), prefix)
            for prefix in sorted(candidates, reverse=True)
        )
        prefixes = {
            roles[-1:]: prefix
            for roles, prefix in with_roles
            if re.fullmatch("s?(ua)*u?", roles)
        }.values()
    repairs = (_merge_edits(*edits) for edits in product(prefixes, _INSERTIONS))
    return min(
        repair
        for repair in repairs
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def conversation_audit(turns: list[tuple]) -> tuple:
    """Audit a conversation given as (turn, role, text) rows.

    Returns the counts of missing turn numbers, blank, duplicate and truncated turns, and invalid role transitions,
    followed by the repair's cost, its audit string, and the SHA-256 digest of the repaired conversation.
    """
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    validated_turns = validate_turns(turns)
    faults, (cost, audit, repaired) = Counter(
        fault for *_, fault in validated_turns
    ), repair(validated_turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults[name] for name in ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(_role_initials(validated_turns))
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )
