import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    is_single_python_pass,
    generate_text,
    with_clashing_columns,
)
from wardloom.llm import groups
from wardloom.llm.language import identify_languages, train_language_model

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ung ein ber ta ti zä".split(),
    "cc": "ле ми но ра се".split(),
}


def make_corpus(spark, doc_ids: range, n_words: int, *extra_rows: tuple):
    rows = [
        (i, generate_text(i, n_words, syllables), lang)
        for i in doc_ids
        for lang, syllables in SYLLABLES.items()
    ]
    return with_clashing_columns(
        make_documents(spark, [*rows, *extra_rows], "lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "ignored", None),
        (2, "123", "dd"),
        *[(3, "kakukakukaku", "bb")] * 2,
    ]
    return train_language_model(make_corpus(spark, range(20), 100, *edge_case_rows))


def test_identifies_language_of_unseen_documents(spark, model):
    predictions_df = identify_languages(make_corpus(spark, range(100, 200), 8), model)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert is_single_python_pass(predictions_df)


def test_known_word_takes_precedence_over_its_ngrams(model):
    assert model.identify("Kakukakukaku")[0] == "bb"
    assert model.identify("Kakukakukakuka")[0] == "aa"


def test_unknown_word_backs_off_to_character_unigrams(model):
    assert model.identify("xxäxx")[0] == "bb"


def test_edge_case_rows(spark, model):
    texts = [None, "", " 12 ½ _ 😀", "漢字", "ignored", "ле" * 500_000]
    predictions = (
        identify_languages(
            make_documents(spark, [(None, text) for text in texts]), model
        )
        .drop("text")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [
        ("und", 0)
    ] * 3 + [("aa", pytest.approx(1 / 3))]
    assert predictions[-1].lang_pred == "cc"
    assert model.languages == ("aa", "bb", "cc") and "ignored" not in model.words


def test_model_respects_vocabulary_size_limits(spark):
    small_model = train_language_model(
        make_corpus(spark, range(20), 100), max_words=10, max_grams=200
    )
    assert len(small_model.words) <= 10 and len(small_model.grams) <= 200
    assert [
        small_model.identify(generate_text(99, 30, syllables))[0]
        for syllables in SYLLABLES.values()
    ] == list(SYLLABLES)


@pytest.mark.parametrize(
    ("max_carried", "max_broadcast"), [(100_000, 0), (40, 100_000), (0, 0)]
)
def test_scores_match_brute_force_regardless_of_in_memory_vocabulary_size(
    spark, monkeypatch, max_carried, max_broadcast
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast)
    long_word = generate_text(0, 40, SYLLABLES["aa"]).replace(" ", "")[
        : 40 if max_carried > 40 else 70
    ]
    training_df = make_corpus(
        spark, range(5), 60, (7, f"{long_word} 𐐨𐐩𐐪", "bb"), (8, None, "aa")
    )
    model = train_language_model(
        training_df, max_words=max_carried, max_grams=max_carried
    )
    assert (model.remainder is None) == (max_carried > 40)

    mixed_syllables = [
        syllable for syllables in SYLLABLES.values() for syllable in syllables
    ] + ["x", "𐐩"]
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        f"{long_word}ka",
        "漢字",
        *(generate_text(i, 1 + i % 5, mixed_syllables) for i in range(300)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    docs = with_clashing_columns(make_documents(spark, rows))
    predictions_df = identify_languages(docs, model)
    training_examples = [(row.text, row.lang) for row in training_df.collect()]
    expected = dict(
        zip(texts, brute_force.language_scores(training_examples, texts), strict=True)
    )
    predictions = predictions_df.collect()
    assert predictions_df.columns == docs.columns and sorted(map(repr, rows)) == sorted(
        repr(row[:2]) for row in predictions
    )
    assert [row.lang_pred for row in predictions] == [
        expected[row.text][0] for row in predictions
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [expected[row.text][1] for row in predictions], abs=1e-5
    )
    assert (expected[long_word][0], expected[f"{long_word}ka"][0]) == ("bb", "aa")
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(make_corpus(spark, range(0), 0))
    assert untrained_model.identify("kaki") == ("und", 0)
    assert identify_languages(make_documents(spark, []), untrained_model).isEmpty()
