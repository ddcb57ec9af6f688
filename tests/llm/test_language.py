"""Tests for language identification on unseen and mixed-language documents."""

import pytest
from pyspark.sql.functions import lit

from flatledger.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.texts import DOCUMENTS_SCHEMA, generate_text, collect_sorted_rows

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu"),
    "bb": ("sch", "ei", "ung", "ber", "tä"),
    "cc": ("ou", "eau", "ré", "tion", "le"),
}


def generate_language_text(language, count, seed="unseen"):
    return generate_text(seed, count, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [(None, "привет мир"), ("aa", None), ("bb", "123")]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def predict_languages(spark, model, texts):
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), DOCUMENTS_SCHEMA
    ).withColumn("score", lit("x"))
    return identify_languages(docs_df.coalesce(2), model).collect()


def test_detects_languages_and_their_proportions(spark, model):
    mixtures = [
        {"aa": 1},
        {"bb": 300},
        {"aa": 30, "cc": 70},
        {"aa": 100, "bb": 250, "cc": 150},
        {"cc": 10_000, "aa": 30_000},
    ]
    texts = [
        " ".join(generate_language_text(*part) for part in mixture.items())
        for mixture in mixtures
    ]
    for mixture, row in zip(
        mixtures, predict_languages(spark, model, texts), strict=True
    ):
        expected_shares = {
            lang: count / sum(mixture.values()) for lang, count in mixture.items()
        }
        assert row.languages == pytest.approx(expected_shares, abs=0.02)
        assert row.lang_pred == max(expected_shares, key=expected_shares.get)
        assert row.score == row.languages[row.lang_pred]


def test_ignores_single_word_in_another_language(spark, model):
    [row] = predict_languages(
        spark,
        model,
        [f"{generate_language_text('aa', 300)} {generate_language_text('bb', 1)}"],
    )
    assert row.languages == {"aa": 1.0}


def test_non_alphabetic_text_is_undetermined_and_unknown_languages_score_zero(
    spark, model
):
    *non_alphabetic_rows, unknown_row = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 😀 ́", "привет 漢字"]
    )
    assert [
        (row.lang_pred, row.score, row.languages) for row in non_alphabetic_rows
    ] == [("und", 0.0, {})] * 4
    assert unknown_row.lang_pred in SYLLABLES and (
        unknown_row.score,
        unknown_row.languages,
    ) == (0, {"und": 1})


def test_filter_keeps_known_and_mixed_language_rows_unchanged(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 40) for lang in SYLLABLES)
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (None, generate_language_text("aa", 9)),
        (2, "привет мир"),
        (3, None),
    ]
    docs_df = (
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        .withColumn("languages", lit(7))
        .coalesce(1)
    )
    assert collect_sorted_rows(filter_known_languages(docs_df, model)) == [
        (*row, 7) for row in rows[:3]
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert predict_languages(spark, empty_model, ["some words"])[0].lang_pred == "und"
