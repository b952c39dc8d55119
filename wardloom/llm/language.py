"""Word-based language identification with backoff to character n-grams (Jauhiainen et al. 2016).

An in-vocabulary word scores its log frequency in each language. An out-of-vocabulary (OOV) word scores the mean log
frequency of its n-grams, at the highest order for which the model knows at least one. The language with the highest
total is predicted.

The model keeps every word and n-gram seen in training. The most frequent are broadcast to the tasks, so most of a text
is scored map-side. The rest stay in an overflow table, to which the remaining words are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    log2,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wardloom.functions.columns import constant_array, let
from wardloom.llm.groups import join_lookup, join_salted, row_struct
from wardloom.llm.texts import (
    map_slices,
    map_texts,
    iter_slices,
    text_or_empty,
    with_struct_fields,
)
from wardloom.operators.joins import join_group_aggregates
from wardloom.operators.small import collect_if_small
from wardloom.scratch import spool, spooled

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# Any language may borrow a word at this fraction of its top frequency, so a foreign passage is weighted by its length.
_LOANWORD_RATE = 0.03
# Log frequencies are stored as fixed-point integers, so their sums do not depend on partitioning.
_FIXED_POINT_SCALE = 1 << 20
# Longer words stay in the overflow table regardless of frequency, which bounds the broadcast size in bytes.
_MAX_BROADCAST_WORD_LENGTH = 64
_MAX_COUNTS_PER_TASK = 1_000_000
_OOV_WORDS_PER_TASK = 50_000
_SLICE_BYTES = 4 << 20
_BINS_PER_DOUBLING = 64

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
_OOV_WORD_TYPE = pa.struct([("feature", pa.string()), ("n", pa.int32())])
_WORD_SCORES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("points", pa.list_(pa.int64())),
        ("others", pa.list_(_OOV_WORD_TYPE)),
    ]
)


class OverflowFeatures(NamedTuple):
    """Tables of ``feature``, ``language`` and ``points`` for the non-broadcast ``words`` and for all ``grams``."""

    words: DataFrame
    grams: DataFrame


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``words`` and ``grams`` map features to rows of the weight matrix ``points``, which has a column per language.

    Weights are log frequencies relative to a language that lacks the feature. ``remainder`` holds the features that did
    not fit in the broadcast model.
    """

    languages: tuple[str, ...]
    words: dict[str, int]
    grams: dict[str, int]
    points: np.ndarray
    longest_gram: int
    remainder: OverflowFeatures | None = None

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, temperature-scaled because words are not independent.

        This runs without Spark, so it ignores ``remainder``.
        """
        counts = Counter(_normalize_text(text).split())
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        counts_by_row = {
            self.words[word]: count
            for word, count in counts.items()
            if word in self.words
        }
        scores = (
            np.array(list(counts_by_row.values()), np.int64)
            @ self.points[list(counts_by_row)]
        )
        for word, count in counts.items():
            if word not in self.words and (rows := self._back_off(word)):
                scores += count * (self.points[rows].sum(axis=0) // len(rows))
        odds = np.exp(
            (scores - scores.max()) / _FIXED_POINT_SCALE / math.sqrt(counts.total())
        )
        return self.languages[scores.argmax()], float(1 / odds.sum())

    def _back_off(self, word: str) -> list[int]:
        padded, vocabulary = f" {word} ", self.grams
        for n in range(min(self.longest_gram, len(padded)), 0, -1):
            if rows := [
                vocabulary[gram]
                for i in range(len(padded) - n + 1)
                if (gram := padded[i : i + n]) in vocabulary
            ]:
                return rows
        return []


def train_language_model(
    docs: DataFrame,
    max_words: int = 200_000,
    max_grams: int = 100_000,
    max_ngram_order: int = 4,
) -> LanguageModel:
    """Train on the word and n-gram counts of all documents with a non-null ``lang``. Duplicate rows are each counted.

    At most ``max_words`` and ``max_grams`` (language, feature) pairs are broadcast. The rest are stored in the shared
    directory, so these limits do not affect the results.
    """
    text = make_valid_utf8(text_or_empty())
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text.alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, n long"
    )
    with spooled(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    ) as (word_counts, _):
        language_rows = collect_if_small(
            word_counts.select("lang").distinct(), MAX_LANGUAGES
        )
        if language_rows is None:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} values, so it cannot be a language."
            )
        languages = tuple(sorted(row.lang for row in language_rows))
        all_words = _compute_feature_weights(
            word_counts.withColumn("order", lit(0)), languages, _LOANWORD_RATE
        )
        grams_by_order = (
            _char_ngrams(col("feature"), order + 1) for order in range(max_ngram_order)
        )
        occurrences = word_counts.withColumn(
            "feature", explode(concat(*grams_by_order))
        )
        with spooled(
            occurrences.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        ) as (gram_counts, _):
            all_grams = _compute_feature_weights(
                gram_counts.withColumn("order", length("feature")),
                languages,
                loan_rate=0,
            )

    is_broadcast_word = _top_frequency_filter(all_words, max_words)
    is_broadcast_gram = _top_frequency_filter(all_grams, max_grams)
    words, word_weights = _build_weight_matrix(
        all_words.filter(is_broadcast_word), len(languages), first_row=0
    )
    grams, gram_weights = _build_weight_matrix(
        all_grams.filter(is_broadcast_gram), len(languages), first_row=len(words)
    )
    rare_words = all_words.filter(~is_broadcast_word)
    fits_in_broadcast = (
        rare_words.isEmpty() and all_grams.filter(~is_broadcast_gram).isEmpty()
    )
    overflow = None if fits_in_broadcast else OverflowFeatures(rare_words, all_grams)
    return LanguageModel(
        languages,
        words,
        grams,
        np.vstack([word_weights, gram_weights]),
        max_ngram_order,
        overflow,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties, such as for a script not seen in training, go to the first language in code point order, with the probability
    split evenly.

    If the whole model is broadcast, there is no shuffle. Otherwise ``docs`` is read twice, and the columns used
    downstream are joined to the predictions.
    """
    if model.remainder is None:
        return with_struct_fields(
            docs, map_texts(model.identify, text_or_empty(), _PREDICTION_TYPE)
        )

    score_words = partial(
        _score_known_words,
        pa.array(list(model.words), pa.string()),
        model.points[: len(model.words)],
    )
    key = struct("doc_id", xxhash64(text_or_empty()).alias("content")).alias("key")
    scored_docs = docs.select(
        key,
        map_slices(score_words, text_or_empty(), _WORD_SCORES_TYPE, _SLICE_BYTES).alias(
            "tally"
        ),
    )
    partial_scores = spool(
        scored_docs.select(
            "key", monotonically_increasing_id().alias("number"), "tally.*"
        )
    )
    oov_scores = (
        _score_oov_words(partial_scores, model)
        .groupBy("number", "language")
        .agg(F.sum("points").alias("points"))
        .groupBy("number")
        .agg(
            map_from_entries(collect_list(struct("language", "points"))).alias("earned")
        )
    )
    total_scores = transform(
        "points", lambda score, i: score + coalesce(try_element_at("earned", i), lit(0))
    )
    predictions = (
        partial_scores.join(oov_scores, "number", "left")
        .select(
            "key",
            let(total_scores, lambda points: _predict(points, model.languages)).alias(
                "prediction"
            ),
        )
        .distinct()
    )
    joined = join_group_aggregates(
        docs.select(row_struct(docs), key), predictions, ["key"], "left"
    )
    row = col("row")
    for name in _PREDICTION_TYPE.names:
        row = row.withField(name, col("prediction")[name])
    return joined.select(row.alias("row")).select("row.*")


def _score_oov_words(partial_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each word missing from the broadcast vocabulary, in rows keyed by text ``number`` and ``language``."""
    oov_words = partial_scores.select("number", inline("others"))
    # A word frequent enough to skew the join also appears in a 1% sample of the texts. The sample only affects salting.
    sampled_sizes = (
        oov_words.filter(xxhash64("number") % 100 == 0)
        .groupBy("feature")
        .agg(F.count("*").alias("group_size"))
    )
    rare_words = model.remainder.words.select("feature", "language", "points")
    joined = join_salted(
        oov_words,
        rare_words,
        "feature",
        salt_by="number",
        how="left",
        sizes=sampled_sizes,
    )
    unmatched_word = when(isnull("language"), col("feature")).alias("word")
    backoff_steps = [
        spool(joined.select("number", "n", "language", "points", unmatched_word))
    ]
    for order in range(model.longest_gram, 0, -1):
        unmatched = (
            backoff_steps[-1].filter(isnotnull("word")).select("number", "n", "word")
        )
        if not (n_tasks := math.ceil(unmatched.count() / _OOV_WORDS_PER_TASK)):
            break
        backoff_steps.append(
            spool(
                _score_ngrams(
                    unmatched.repartition(n_tasks, "number", "word"),
                    model.remainder,
                    order,
                )
            )
        )
    scored_words = reduce(DataFrame.union, backoff_steps).filter(isnotnull("language"))
    return scored_words.selectExpr("number", "language", "bigint(n) * points AS points")


def _score_ngrams(
    oov_words: DataFrame, overflow: OverflowFeatures, order: int
) -> DataFrame:
    """Average the weights of each word's known n-grams of one order. If it has none, ``word`` stays set for backoff."""
    grams = oov_words.withColumn(
        "feature", explode_outer(_char_ngrams(col("word"), order))
    )
    gram_weights = overflow.grams.filter(length("feature") == order)
    return (
        join_lookup(grams, gram_weights, "feature", salt_by="number", how="left")
        .groupBy("number", "word", "n", "language")
        .agg(F.sum("points").alias("points"), count_if("is_home").alias("n_grams"))
        .withColumn(
            "n_grams", F.sum("n_grams").over(Window.partitionBy("number", "word"))
        )
        .filter("language IS NOT NULL OR n_grams = 0")
        .selectExpr(
            "number",
            "n",
            "language",
            "points DIV n_grams AS points",
            "if(n_grams = 0, word, NULL) AS word",
        )
    )


def _predict(points: Column, languages: tuple[str, ...]) -> Column:
    def build_prediction(max_score: Column) -> Column:
        logits = transform(
            points,
            lambda score: (score - max_score) / _FIXED_POINT_SCALE / sqrt("n_words"),
        )
        language = element_at(
            constant_array(languages, "string"),
            array_position(points, max_score).cast("int"),
        )
        sum_exp = aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit))
        return struct(language.alias("lang_pred"), (1 / sum_exp).alias("score"))

    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return when(col("n_words") > 0, let(array_max(points), build_prediction)).otherwise(
        undetermined
    )


def _normalize_text(text: str) -> str:
    """Return the text's words, lowercased and space-separated. Most texts take a fast path that skips the regex."""
    cleaned = text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACES).decode()
    return (
        cleaned
        if cleaned.replace(" ", "").isalpha()
        else " ".join(_WORD_PATTERN.findall(cleaned))
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split the texts into words. Returns the index of each word's text, and the dictionary-encoded words."""
    tokens = pc.ascii_split_whitespace(
        pa.array([*map(_normalize_text, texts.to_pylist())], pa.string())
    )
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.value_parent_indices().filter(is_word).to_numpy(),
        tokens.flatten().filter(is_word).dictionary_encode(),
    )


def _count_words_by_group(
    group_ids: np.ndarray, words: pa.DictionaryArray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each distinct (group, word) pair with its count, sorted by group."""
    pairs, counts = np.unique(
        group_ids * len(words.dictionary) + words.indices.to_numpy(), return_counts=True
    )
    pair_group_ids, word_ids = np.divmod(pairs, len(words.dictionary))
    return pair_group_ids, words.dictionary.take(word_ids), counts


def _score_known_words(
    carried: pa.Array, points: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Return each text's word count, its scores from the broadcast vocabulary ``carried``, and its OOV word counts."""
    text_ids, words = _tokenize_texts(texts)
    rows = (
        pc.index_in(words.dictionary, carried)
        .fill_null(-1)
        .take(words.indices)
        .to_numpy()
    )
    known_text_ids = text_ids[rows >= 0]
    known_rows = rows[rows >= 0]
    offsets = np.arange(len(texts) + 1)
    scores = np.column_stack(
        [
            np.bincount(known_text_ids, column[known_rows], len(texts))
            for column in points.T
        ]
    )
    oov_text_ids, features, counts = _count_words_by_group(
        text_ids[rows < 0], words.filter(rows < 0)
    )
    oov_words = pa.StructArray.from_arrays(
        [features, counts.astype(np.int32)], fields=list(_OOV_WORD_TYPE)
    )
    columns = [
        np.bincount(text_ids, minlength=len(texts)),
        pa.ListArray.from_arrays(
            offsets * points.shape[1], scores.astype(np.int64).ravel()
        ),
        pa.ListArray.from_arrays(np.searchsorted(oov_text_ids, offsets), oov_words),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_WORD_SCORES_TYPE))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts within the task, so a frequent word is not shuffled once per occurrence."""
    buffer: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        aggregated = (
            pa.concat_tables(buffer)
            .group_by(["lang", "feature"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer.clear()
        return aggregated.rename_columns({"n_sum": "n"}).to_batches()

    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        remaining_lang_ids = languages.indices.to_numpy().astype(np.int64)
        for texts in iter_slices(batch["text"], _SLICE_BYTES):
            text_ids, words = _tokenize_texts(texts)
            lang_ids, features, counts = _count_words_by_group(
                remaining_lang_ids[text_ids], words
            )
            buffer.append(
                pa.table(
                    {
                        "lang": languages.dictionary.take(lang_ids),
                        "feature": features,
                        "n": counts,
                    }
                )
            )
            remaining_lang_ids = remaining_lang_ids[len(texts) :]
            if sum(map(len, buffer)) > _MAX_COUNTS_PER_TASK:
                yield from flush()
    if buffer:
        yield from flush()


def _char_ngrams(word: Column, order: int) -> Column:
    """Return a word's character n-grams. For orders above 1, the word is padded with a space on each side."""
    padded = concat(lit(" "), word, lit(" "))
    return (
        regexp_extract_all(padded, lit(f"(?=({'.' * order}))."))
        if order > 1
        else split(word, "")
    )


def _compute_feature_weights(
    counts: DataFrame, languages: tuple[str, ...], loan_rate: float
) -> DataFrame:
    """Compute and materialize ``points`` per ``feature`` and ``language`` from relative frequencies within each order.

    ``is_home`` marks the language in which a feature is most frequent, and all of the feature's rows get the ``bin`` of
    that frequency. The totals are small enough to broadcast because there are few languages.
    """
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    frequencies = counts.join(broadcast(totals), ["lang", "order"]).withColumn(
        "frequency", expr("n / total")
    )
    min_frequency = frequencies.agg(F.min("frequency")).first()[0] or 1.0
    feature_window = Window.partitionBy("feature").orderBy(desc("frequency"), "lang")
    top_frequency = first("frequency").over(feature_window)
    baseline_frequency = greatest(top_frequency * loan_rate, lit(min_frequency / 2))
    return spool(
        frequencies.select(
            "feature",
            (array_position(constant_array(languages, "string"), col("lang")) - 1)
            .cast("int")
            .alias("language"),
            greatest(
                F.round(
                    log(col("frequency") / baseline_frequency) * _FIXED_POINT_SCALE
                ),
                lit(0),
            )
            .cast("int")
            .alias("points"),
            (row_number().over(feature_window) == 1).alias("is_home"),
            floor(log2(top_frequency) * _BINS_PER_DOUBLING).alias("bin"),
        )
    )


def _top_frequency_filter(features: DataFrame, limit: int) -> Column:
    """Build a filter for at most ``limit`` top-frequency rows. Sorting would fetch that many from every partition."""
    is_short = length("feature") <= _MAX_BROADCAST_WORD_LENGTH
    histogram = sorted(
        features.filter(is_short).groupBy("bin").count().collect(), reverse=True
    )
    n_bins = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, "right"
    )
    return (
        is_short & (col("bin") >= histogram[n_bins - 1].bin) if n_bins else lit(False)
    )


def _build_weight_matrix(
    carried: DataFrame, n_languages: int, first_row: int
) -> tuple[dict[str, int], np.ndarray]:
    entries = carried.select("feature", "language", "points").toArrow()
    features = entries["feature"].unique()
    weights = np.zeros((len(features), n_languages), np.int32)
    weights[
        pc.index_in(entries["feature"], features).to_numpy(),
        entries["language"].to_numpy(),
    ] = entries["points"]
    return {
        feature: row for row, feature in enumerate(features.to_pylist(), first_row)
    }, weights
