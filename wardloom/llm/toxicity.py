"""Detect toxic passages as the maximal scoring segments of a text's token log-odds.

Summing over the whole text would dilute a single toxic paragraph in a long document, while using only the top passage
would bias scores against long texts. Instead, passages are detected locally and normalized using the extreme-value
distribution of segment scores (Karlin and Altschul 1990): a clean text of n tokens has about K n exp(-s) segments that
score s or more.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    asinh,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode_outer,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardloom.functions.columns import let
from wardloom.llm.groups import join_groups
from wardloom.llm.segments import find_maximal_segments
from wardloom.llm.texts import (
    WORD_PATTERN,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from wardloom.llm.training import sample_labelled_docs
from wardloom.scratch import checkpoint

_TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# Critical value of the likelihood-ratio (G-test) statistic at p = 0.001.
_MIN_SIGNIFICANCE = 10.83
_MIN_LOG_ODDS = 1.0
_STEM_LENGTH = 5
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 5

_PASSAGE_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("log_odds", pa.float64())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("passages", pa.list_(_PASSAGE_TYPE))]
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic tokens and stems, with a slightly negative background score for all other tokens.

    A token missing from the lexicon falls back to its stem, which covers inflections too rare to be learned.
    """

    log_odds: dict[str, float]
    background: float

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Return the token count and each maximal segment's (start, end, score), with offsets in code points."""
        tokens = _tokenize(text)
        lookup = self.log_odds.get
        token_scores = {
            token: lookup(token) or lookup(_stem(token), self.background)
            for token in set(tokens)
        }
        segments = find_maximal_segments(
            np.fromiter(map(token_scores.get, tokens), float, len(tokens))
        )
        spans = (
            [match.span() for match in _TOKEN_PATTERN.finditer(text)]
            if segments
            else []
        )
        return len(tokens), [
            (spans[start][0], spans[end - 1][1], score)
            for start, end, score in segments
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the Karlin-Altschul constant K, and the logistic calibration from evidence to probability."""

    lexicon: Lexicon
    segment_rate: float
    slope: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 50_000,
    prior_count: float = 2.0,
) -> ToxicityModel:
    """Fit the model to ``labels.toxic`` on at most ``max_training_docs`` documents, sampled by id hash.

    Each class's token distribution has a Dirichlet prior. Together the priors add ``prior_count`` pseudocounts to every
    token, split in proportion to class size, which shrinks the log-odds of rare tokens towards zero. The lexicon
    contains every significant token, and is empty unless both classes are present.

    Null texts are treated as empty. Duplicate rows share one weight, as near-duplicates do. Null labels and rows with a
    null id are ignored.
    """
    examples = _downweight_near_duplicates(
        checkpoint(sample_labelled_docs(docs, labels, "toxic", max_training_docs))
    )
    lexicon = _learn_lexicon(examples, prior_count)
    scanned = checkpoint(
        examples.select("label", "weight", _scan_passages(lexicon).alias("scan"))
    )
    segment_rate = _estimate_segment_rate(scanned.filter(~col("label")))
    evidence = _aggregate_evidence(col("scan"), segment_rate)
    points = (
        scanned.groupBy(evidence, col("label").cast("double"))
        .agg(F.sum("weight").cast("double"))
        .collect()
    )
    return ToxicityModel(
        lexicon,
        segment_rate,
        *_fit_logistic(*np.array(sorted(points)).reshape(-1, 3).T),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add each document's toxicity ``score``, from 0 to 1, and its significant ``passages``.

    A passage has start and end offsets in code points, its log-odds, and a ``p_value``: the probability that a clean
    text of the same length has a passage scoring at least as high. A null or empty text has no passages and scores like
    a single non-toxic word. Each score depends only on the row's text, so no shuffle is needed.
    """

    def score_scan(scan: Column) -> Column:
        def with_p_value(passage: Column) -> Column:
            return passage.withField(
                "p_value",
                -expm1(-exp(-_normalize_score(passage, scan, model.segment_rate))),
            )

        passages = F.filter(
            transform(scan.passages, with_p_value),
            lambda passage: passage.p_value <= max_p_value,
        )
        score = 1 / (
            1
            + exp(
                -model.slope * _aggregate_evidence(scan, model.segment_rate)
                - model.intercept
            )
        )
        return struct(score.alias("score"), passages.alias("passages"))

    return with_struct_fields(docs, let(_scan_passages(model.lexicon), score_scan))


def _tokenize(text: str) -> list[str]:
    return " ".join(_TOKEN_PATTERN.findall(text)).lower().split()


def _stem(token: str) -> str:
    return token[:_STEM_LENGTH] + "*" if len(token) >= _STEM_LENGTH else token


def _tokens_and_stems(text: str) -> list[str]:
    tokens = set(_tokenize(text))
    return [*tokens.union(map(_stem, tokens))]


def _scan_passages(lexicon: Lexicon) -> Column:
    return map_texts(lexicon.scan, text_or_empty(), _SCAN_RESULT_TYPE)


def _normalize_score(passage: Column, scan: Column, segment_rate: float) -> Column:
    """Normalize a passage's score for text length by subtracting log(K n), giving a standard Gumbel variable."""
    return passage.log_odds - log(segment_rate * scan["n_tokens"])


def _aggregate_evidence(scan: Column, segment_rate: float) -> Column:
    """Sum the softplus of the normalized passage scores, so passages below chance level contribute almost nothing.

    The sum is compressed with asinh to keep outliers from dominating the fit.
    """

    def add_softplus(acc: Column, passage: Column) -> Column:
        score = _normalize_score(passage, scan, segment_rate)
        return acc + greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))

    return asinh(aggregate(scan["passages"], lit(0.0), add_softplus) / 4)


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Give each near-duplicate cluster a total ``weight`` of about one, so its benign words are not learned as toxic.

    Cluster size is estimated from the number of texts sharing each hash in a text's bottom-k MinHash sketch. The second
    largest count is used, since the largest may come from boilerplate. Weights are decimals so that their sums do not
    depend on row order.
    """

    def hash_shingles(words: Column) -> Column:
        shifted = [
            F.slice(words, shift + 1, size(words)) for shift in range(_SHINGLE_WORDS)
        ]
        return transform(arrays_zip(*shifted), lambda shingle: xxhash64(shingle))

    hashes = let(regexp_extract_all("text", lit(WORD_PATTERN), 0), hash_shingles)
    sketch = F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)
    doc_hashes = examples.select("doc_id", explode_outer(sketch).alias("hash")).fillna(
        0, "hash"
    )
    doc_hash_counts = checkpoint(doc_hashes.groupBy("doc_id", "hash").count())
    hash_counts = doc_hash_counts.groupBy("hash").agg(
        F.sum("count").alias("texts"), count("*").alias("group_size")
    )
    sizes = sort_array(collect_list("texts"), asc=False)
    weights = (
        join_groups(doc_hash_counts, checkpoint(hash_counts), "hash")
        .groupBy("doc_id")
        .agg(
            (1 / coalesce(get(sizes, 1), sizes[0])).cast("decimal(8,7)").alias("weight")
        )
    )
    return examples.join(broadcast(checkpoint(weights)), "doc_id")


def _learn_lexicon(examples: DataFrame, prior_count: float) -> Lexicon:
    """Learn token log-odds from document frequencies, so repetition within one text cannot make a word toxic."""
    distinct_tokens = map_texts(_tokens_and_stems, col("text"), pa.list_(pa.string()))
    class_masks = {"toxic": col("label"), "clean": ~col("label")}
    counts = checkpoint(
        examples.select(
            "label", "weight", explode_outer(distinct_tokens).alias("token")
        )
        .groupBy("token")
        .agg(
            *(
                F.sum(when(mask, col("weight")).otherwise(0)).alias(name)
                for name, mask in class_masks.items()
            )
        )
    ).dropna()
    total_toxic, total_clean = (
        float(total or 0) for total in counts.agg(*map(F.sum, class_masks)).first()
    )
    if not total_toxic or not total_clean:
        return Lexicon({}, -1.0)

    prior = total_toxic / (total_toxic + total_clean)
    toxic, clean = (col(name).cast("double") for name in class_masks)
    log_odds = log((toxic / prior + prior_count) / (clean / (1 - prior) + prior_count))
    g_statistic = 2 * (
        _g_test_term(toxic, (toxic + clean) * prior)
        + _g_test_term(clean, (toxic + clean) * (1 - prior))
    )
    toxic_terms = (
        counts.select(
            "token",
            toxic.alias("toxic"),
            log_odds.alias("log_odds"),
            g_statistic.alias("significance"),
        )
        .filter(
            (col("log_odds") >= _MIN_LOG_ODDS)
            & (col("significance") >= _MIN_SIGNIFICANCE)
        )
        .collect()
    )
    excess = math.fsum(row.toxic * -math.expm1(-row.log_odds) for row in toxic_terms)
    return Lexicon(
        {row.token: row.log_odds for row in toxic_terms},
        math.log1p(-excess / (total_toxic + prior_count)),
    )


def _g_test_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _estimate_segment_rate(clean_df: DataFrame) -> float:
    """Estimate K from how often segments of clean texts reach each of several thresholds, and return the maximum."""
    thresholds = range(1, 6)

    def count_passages(threshold: int) -> Column:
        return size(
            F.filter("scan.passages", lambda passage: passage.log_odds >= threshold)
        )

    exprs = [col("scan.n_tokens"), *map(count_passages, thresholds)]
    n_tokens, *counts = (
        float(total or 0)
        for total in clean_df.agg(*(F.sum(col("weight") * n) for n in exprs)).first()
    )
    return max(
        (n + 1) * math.exp(threshold)
        for threshold, n in zip(thresholds, counts, strict=True)
    ) / (n_tokens + 1)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A weak ridge penalty keeps both finite under perfect separation."""
    design = np.column_stack([evidence, np.ones(len(evidence))])
    ridge, coefficients = 0.05, np.zeros(2)
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        gradient = design.T @ (weights * (labels - predicted)) - ridge * coefficients
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(2)
        coefficients += np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(coefficients[0]), float(coefficients[1])
