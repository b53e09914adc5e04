"""Tests for language identification, using synthetic languages."""

import random

import pytest

from courtside.llm.languages import identify_languages, keep_identified, train_languages
from tests.llm.corpora import documents, random_text, with_clashing_columns
from tests.support import collect_sorted

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti",
    "bb": "the ing er an st ou ka lo",
    "cc": "да не по ст ра ов ко ли",
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    languages = ["aa"] * 2_000 + ["bb"] * 60 + ["cc"] * 20
    rows = [
        (doc_id, random_text(rng, 50, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return with_clashing_columns(
        documents(
            spark, [*rows, (None, "123", "dd"), (-1, None, "ee"), (-2, "kalo", None)]
        )
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_languages(examples, examples_per_language=50)


def test_training_respects_limits_and_is_deterministic(examples, dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    truncated = train_languages(
        examples.repartition(5), examples_per_language=50, dictionary_bytes=100
    )
    assert truncated == {
        language: dictionary[-100:] for language, dictionary in dictionaries.items()
    }
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_languages(examples, max_languages=2)


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, dictionaries):
    rng = random.Random(1)
    cases = [
        (lang, size, convert_case)
        for lang in SYLLABLES
        for size in (8, 60, 30_000)
        for convert_case in (str.lower, str.upper)
    ]
    rows = [
        (doc_id, convert_case(random_text(rng, size, SYLLABLES[lang])), "zz")
        for doc_id, (lang, size, convert_case) in enumerate(cases)
    ]
    predictions = (
        identify_languages(documents(spark, rows), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, *_ in cases
    ]
    assert all(0 < row.score <= 1 for row in predictions)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    rng = random.Random(2)
    mixed_text = f"{random_text(rng, 2_000, SYLLABLES['aa'])} {random_text(rng, 9_000, SYLLABLES['bb'])}"
    unknown_lang_text = random_text(rng, 200, "αλ φα βη τα γα μμ")
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (2, unknown_lang_text),
        (3, None),
        (4, ""),
        (5, "12 !? 😀"),
        (None, "x"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_sorted(
        identify_languages(docs, dictionaries), "doc_id", "lang_pred", "rejected"
    ) == [
        (None, "aa", True),
        (1, "bb", False),
        (1, "bb", False),
        (2, "aa", True),
        *((n, "und", True) for n in (3, 4, 5)),
    ]
    assert collect_sorted(keep_identified(docs, dictionaries)) == collect_sorted(
        docs.where("doc_id = 1")
    )


def test_handles_single_language_empty_model_and_empty_input(spark, dictionaries):
    docs = documents(
        spark, [(1, random_text(random.Random(3), 40, SYLLABLES["aa"])), (2, "zzz qqq")]
    )
    assert collect_sorted(
        keep_identified(docs, {"aa": dictionaries["aa"]}), "doc_id"
    ) == [(1,)]
    empty_model = train_languages(documents(spark, []))
    assert (
        collect_sorted(
            identify_languages(docs, empty_model), "lang_pred", "score", "rejected"
        )
        == [("und", 0.0, True)] * 2
    )
    assert identify_languages(documents(spark, []), dictionaries).isEmpty()
