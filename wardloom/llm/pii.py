"""Detect PII: well-formed identifiers by format, and other identifiers by bootstrapping from their contexts.

The seeds are validated emails, IP addresses, card numbers and phone numbers, plus any supplied by the caller. A pattern
combines the words adjacent to a candidate identifier with the candidate's family, such as date or address. Confidence
propagates over the bipartite graph of patterns and candidates, as in Snowball (Agichtein and Gravano 2000): a pattern
is trusted if most of its matches are labelled with the same kind, and its other matches then receive that label.
Candidates are also grouped by exact shape, and are down-weighted if their shape mostly occurs in other contexts.
Texts are read once and never shuffled, and only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode_outer,
    forall,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from wardloom.functions.columns import let
from wardloom.llm.groups import join_lookup, join_salted
from wardloom.llm.spans import locate_matches, sort_spans
from wardloom.llm.texts import text_or_empty
from wardloom.scratch import checkpoint


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


@dataclass(frozen=True)
class PiiFormat:
    """An identifier format: a cheap prefilter regex with no false negatives, the full regex, and a validator."""

    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not affect the matches. They keep Java's regex engine linear-time and
# prevent stack overflows.
FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": PiiFormat(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    "card": PiiFormat("[0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
SEED_KINDS = tuple(FORMATS)
LEARNED_PREFIX = "likely_"

# Candidate identifiers: alphanumeric tokens containing a digit, underscore or at sign, and long grouped numbers.
_IDENTIFIER_MARKER_PATTERN = r"[0-9_@]|[(\[]at[)\]]"
_ALPHANUMERIC_ID_PATTERN = (
    rf"(?<![\w.%+@-])(?=[A-Za-z.%+-]*+(?:{_IDENTIFIER_MARKER_PATTERN}))(?=[0-9._%+@-]*+[A-Za-z])"
    r"\w(?:(?:[.%+@-]|[(\[](?:at|dot)[)\]])?\w)*+"
)
_NUMERIC_ID_PATTERN = r"[+(]?[0-9](?:(?:[\x20.-]|\x20?\(|\)[\x20-]?)?[0-9])*+"
_MIN_NAME_LENGTH, _MIN_DIGITS = 6, 7
_CARD_OR_IP_PATTERN = r"\A(?:[0-9](?:[\x20-]?[0-9]){11,18}|[0-9]+(?:\.[0-9]+){3})\z"
_REFUTED_KIND = "refuted"

# A candidate belongs to the first family whose regex matches. Contexts are scored separately for each family.
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = (
    f"{_YEAR}[-. ]{_MONTH}[-. ]{_DAY}",
    f"{_DAY}[-. ]{_DAY}[-. ]{_YEAR}",
    f"{_YEAR}-{_YEAR}",
)
_FAMILY_PATTERNS = {
    "address": r"@|[(\[]at[)\]]",
    "date": rf"\A\(?(?:{'|'.join(_DATE_PATTERNS)}|(?=[0-9]{{8}}){_YEAR}{_MONTH}{_DAY})(?:[ T][0-9]{{1,6}})?\z",
    "amount": r"\A[+(]?[0-9]++(?:[ .][0-9]{3})*+\.[0-9]{1,2}\z",
    "number": r"\A[^A-Za-z]++\z",
    "code": r"\A(?:[^0-9]*+[0-9]){4}",
    "name": "",
}

_LEFT_CONTEXT_PATTERNS = (
    r"(?<!\p{L})(\p{L}++)\P{L}{0,4}\z",
    r"(?<!\p{L})(\p{L}++\P{L}{1,4}\p{L}++)\P{L}{0,4}\z",
)
_RIGHT_CONTEXT_PATTERNS = (r"\A\P{L}{0,4}(\p{L}++\P{L}{1,4}\p{L}++)",)

# Penalties on a pattern's confidence: per match of another kind, per unlabelled match, and a constant prior.
_CONTRARY_WEIGHT = 2.0
_UNKNOWN_WEIGHT = 0.25
_PRIOR_DOUBT = 1.0
# A shape leaves confidence unchanged when this fraction of its identifiers is labelled with the kind being scored.
_NEUTRAL_SHARE = 0.5


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_confidence: float = 0.75,
    max_length: int = 254,
    context_chars: int = 48,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end, confidence), sorted by start, for each row of ``docs``.

    Spans of :data:`SEED_KINDS` are the leftmost non-overlapping matches of their format that pass validation; different
    kinds may overlap. Spans of kind ``likely_...`` are inferred from the seeds in at most ``iterations`` steps, each
    requiring ``min_confidence``. A null or empty text has no spans. Duplicate rows and rows with a null id each get
    their own output row, and duplicates do not increase confidence.

    ``seeds`` supplies known identifiers, such as record numbers, as rows of ``identifier`` and an arbitrary ``kind``.
    They are reported with confidence 1. Like learned identifiers, they must be tokens of at least six characters
    containing a digit, underscore or at sign, or numbers of at least seven digits. Candidates longer than
    ``max_length`` (by default the maximum length of an email address) are ignored, and a pattern's words must lie
    within ``context_chars`` of the candidate. None of these restrictions apply to format matches.
    """
    text = col("text")
    prefiltered = docs.select(
        "doc_id",
        when(text_or_empty().rlike(_IDENTIFIER_MARKER_PATTERN), text_or_empty())
        .otherwise("")
        .alias("text"),
    )
    scanned = checkpoint(
        prefiltered.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            _find_seed_spans(text).alias("seeds"),
            _extract_mentions(text, max_length, context_chars).alias("mentions"),
        )
    )
    mentions = scanned.select("row", inline("mentions"))
    span = struct(
        concat(lit(LEARNED_PREFIX), "kind").alias("kind"), "start", "end", "confidence"
    )
    learned_spans = (
        join_lookup(
            mentions,
            _bootstrap_labels(
                _build_context_graph(mentions, seeds), iterations, min_confidence
            ),
            "identifier",
            "row",
        )
        .groupBy("row")
        .agg(collect_list(span).alias("learned"))
    )
    spans = concat("seeds", coalesce("learned", array()))
    return scanned.join(learned_spans, "row", "left").select(
        "doc_id", sort_spans(spans, SEED_KINDS).alias("spans")
    )


def _find_seed_spans(text: Column) -> Column:
    def find_format_spans(kind: str, pii_format: PiiFormat) -> Column:
        matches = locate_matches(
            when(text.rlike(pii_format.trigger), text), pii_format.pattern
        )
        return transform(
            F.filter(matches, lambda match: pii_format.is_valid(match.value)),
            lambda match: struct(
                lit(kind).alias("kind"),
                match.start,
                match.end,
                lit(1.0).alias("confidence"),
            ),
        )

    return concat(
        *(find_format_spans(kind, pii_format) for kind, pii_format in FORMATS.items())
    )


def _extract_mentions(text: Column, max_length: int, context_chars: int) -> Column:
    """Extract every candidate identifier in a text, with its offsets and surrounding contexts."""

    def is_candidate(value: Column) -> Column:
        is_alphanumeric_id = value.rlike(_IDENTIFIER_MARKER_PATTERN) & (
            length(value) >= _MIN_NAME_LENGTH
        )
        is_numeric_id = (length(_extract_digits(value)) >= _MIN_DIGITS) | value.rlike(
            _CARD_OR_IP_PATTERN
        )
        return (length(value) <= max_length) & when(
            value.rlike("[A-Za-z]"), is_alphanumeric_id
        ).otherwise(is_numeric_id)

    def extract_contexts(match: Column) -> Column:
        before = right(match.before, lit(context_chars))
        after = left(match.after, lit(context_chars))
        left_contexts = [
            concat(_extract_context_words(before, pattern), lit(" _"))
            for pattern in _LEFT_CONTEXT_PATTERNS
        ]
        right_contexts = [
            concat(lit("_ "), _extract_context_words(after, pattern))
            for pattern in _RIGHT_CONTEXT_PATTERNS
        ]
        return array_compact(array(*left_contexts, *right_contexts))

    return transform(
        F.filter(
            locate_matches(text, f"{_ALPHANUMERIC_ID_PATTERN}|{_NUMERIC_ID_PATTERN}"),
            lambda match: is_candidate(match.value),
        ),
        lambda match: struct(
            match.value.alias("identifier"),
            match.start,
            match.end,
            extract_contexts(match).alias("contexts"),
        ),
    )


def _extract_context_words(context: Column, pattern: str) -> Column:
    """Return the words captured by ``pattern``, lowercased and without punctuation, or null if there are none."""
    return let(
        regexp_extract(context, pattern, 1),
        lambda words: when(words != "", regexp_replace(lower(words), r"\P{L}+", " ")),
    )


def _classify_by_format(identifier: Column) -> Column:
    """Return the kind of a valid format match in ``identifier``, ``refuted`` for an invalid card or IP, else null."""
    kinds = [
        when(
            exists(
                regexp_extract_all(identifier, lit(pii_format.pattern), 0),
                pii_format.is_valid,
            ),
            kind,
        )
        for kind, pii_format in reversed(FORMATS.items())
    ]
    return coalesce(*kinds, when(identifier.rlike(_CARD_OR_IP_PATTERN), _REFUTED_KIND))


def _build_context_graph(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Build the (``identifier``, ``pattern``) edges, deduplicated so that repeated text adds no weight.

    Each edge also has the identifier's ``shape``, its ``given_kind`` (set when only the caller labels it), and its
    ``seed_kind`` (from either the caller or a format match).
    """
    identifier = col("identifier")
    family = coalesce(
        *(
            when(identifier.rlike(pattern), name)
            for name, pattern in _FAMILY_PATTERNS.items()
        )
    )
    edges = checkpoint(
        mentions.select("identifier", explode_outer("contexts").alias("context"))
        .distinct()
        .select(
            "identifier",
            concat("context", lit(" for "), family).alias("pattern"),
            regexp_replace(
                regexp_replace(identifier, "[A-Za-z]+", "a"), "[0-9]", "9"
            ).alias("shape"),
            _classify_by_format(identifier).alias("seed_kind"),
        )
    )
    if seeds is None:
        return edges.withColumn("given_kind", lit(None).cast("string"))
    user_labels = checkpoint(
        seeds.groupBy("identifier").agg(F.min("kind").alias("given_kind"))
    )
    return checkpoint(
        join_salted(edges, user_labels, "identifier", salt_by="pattern", how="left")
        .withColumn(
            "given_kind",
            when(isnull(nullif("seed_kind", lit(_REFUTED_KIND))), col("given_kind")),
        )
        .withColumn("seed_kind", coalesce("given_kind", "seed_kind"))
    )


def _bootstrap_labels(
    edges: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Return ``identifier``, ``kind`` and ``confidence`` for identifiers labelled only by the caller or by propagation.

    Scores are sums, so Spark aggregates them map-side before the shuffle, and the joins avoid skew on frequent words
    and shapes.
    """
    user_labels = (
        edges.selectExpr("identifier", "given_kind AS kind", "1D AS confidence")
        .dropna()
        .distinct()
    )
    learned_labels = user_labels.limit(0)
    for _ in range(iterations):
        trusted_patterns = checkpoint(
            _score_patterns(edges, learned_labels).filter(
                col("confidence") >= min_confidence
            )
        )
        candidates = checkpoint(
            join_lookup(
                edges.filter(isnull("seed_kind")),
                trusted_patterns,
                "pattern",
                salt_by="identifier",
            )
            .groupBy("identifier", "shape")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("identifier", "shape", "best.kind", "best.confidence")
        )
        if candidates.isEmpty():
            break
        learned_labels = checkpoint(
            _reweight_by_shape(edges, candidates).filter(
                col("confidence") >= min_confidence
            )
        )
    return checkpoint(user_labels.unionByName(learned_labels))


def _score_patterns(edges: DataFrame, learned_labels: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its best-supported ``kind`` and the ``confidence`` that it matches only that kind."""
    label_confidence = when(col("seed_kind").isNotNull(), 1.0).otherwise(
        coalesce("confidence", lit(0.0))
    )
    pattern_stats = (
        join_lookup(
            edges.filter(isnotnull("pattern")),
            learned_labels,
            "identifier",
            salt_by="pattern",
            how="left",
        )
        .groupBy("pattern", coalesce("seed_kind", "kind").alias("kind"))
        # Sum as decimals so that the result does not depend on row order.
        .agg(
            F.sum(label_confidence.cast("decimal(7,6)")).alias("support"),
            count("*").alias("framed"),
        )
        .groupBy("pattern")
        .agg(
            F.max(when(col("kind") != _REFUTED_KIND, struct("support", "kind"))).alias(
                "best"
            ),
            F.sum("support").alias("known"),
            F.sum("framed").alias("framed"),
        )
    )
    best_support = col("best.support").cast("double")
    total_support = col("known").cast("double")
    penalty = (
        _CONTRARY_WEIGHT * (total_support - best_support)
        + _UNKNOWN_WEIGHT * (col("framed") - total_support)
        + _PRIOR_DOUBT
    )
    return pattern_stats.select(
        "pattern",
        "best.kind",
        (best_support / (best_support + penalty)).alias("confidence"),
    )


def _reweight_by_shape(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Scale each candidate's odds by the fraction of same-shape identifiers that are seeds or candidates of its kind.

    For example, an order number that happens to follow "call" is down-weighted by all the order numbers that do not.
    """
    identifiers = edges.select(
        "identifier", "shape", col("seed_kind").alias("kind")
    ).distinct()
    kind_counts = (
        identifiers.dropna()
        .union(candidates.select(*identifiers.columns))
        .groupBy("shape", "kind")
        .agg(count("*").alias("n"))
    )
    join_key = struct("shape", "kind").alias("shaped_kind")
    smoothed_share = ((col("n") + 2 * _NEUTRAL_SHARE) / (col("count") + 2)).alias(
        "share"
    )
    kind_shares = checkpoint(
        kind_counts.join(identifiers.groupBy("shape").count(), "shape").select(
            join_key, smoothed_share
        )
    )
    weighted = col("confidence") * col("share") / _NEUTRAL_SHARE
    return join_lookup(
        candidates.select("*", join_key),
        kind_shares,
        "shaped_kind",
        salt_by="identifier",
    ).select(
        "identifier",
        "kind",
        (weighted / (weighted + 1 - col("confidence"))).alias("confidence"),
    )
