"""Test that language identification is accurate on held-out documents."""

import math
import random
import re
import string
import zlib
from collections import Counter

import pytest

from duebook.llm import queries
from duebook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support.rows import collect_dicts, read_rows, collect_sorted_tuples

LANGUAGES = ("en", "de", "ru")
TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang, count in zip(LANGUAGES, (12, 11, 10))
    for seed in range(count)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "en"), (91, "123", "en"), (None, "qqq", None)]
    return fit_language_model(
        add_colliding_columns(documents(spark, TRAINING_ROWS + invalid_rows), "owner")
    )


def features(word, order):
    padded = f" {word} "
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language_prediction(text):
    """Predict the language and score word by word, using raw n-gram counts of the training rows."""
    counts = {(lang, order): Counter() for lang in LANGUAGES for order in range(6)}
    for _, training_text, lang in TRAINING_ROWS:
        for word in training_text.split():
            for order in range(6):
                counts[lang, order].update(features(word, order))

    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = dict.fromkeys(LANGUAGES, 0)
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            counts_by_lang = {lang: counts[lang, order] for lang in LANGUAGES}
            known_features = [
                f
                for f in features(word, order)
                if any(lang_counts[f] for lang_counts in counts_by_lang.values())
            ]
            for lang, lang_counts in counts_by_lang.items():
                log_ratios = (
                    math.log(lang_counts[f] / lang_counts.total() / 1e-7)
                    for f in known_features
                    if lang_counts[f]
                )
                scores[lang] += sum(log_ratios) / max(len(known_features), 1)
            if known_features:
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / len(words) ** 0.5)
        for score in scores.values()
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}

    predictions = collect_dicts(queries.document_languages(spark, sample_dir))

    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "The der",
        "Schungly, 7 times!",
        "qxe",
        "日本語",
        "i",
        generate_text(99, 3, "ru"),
        "of UND не",
    ]

    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)

    for doc_id, language, score in collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score"
    ):
        expected_language, expected_score = reference_language_prediction(texts[doc_id])
        assert (language, score) == (
            expected_language,
            pytest.approx(expected_score, abs=1e-4),
        )


def test_edge_cases_get_predictions_and_long_text_is_not_truncated(spark, model):
    long_text = f"{generate_text(50, 100_000)} {generate_text(50, 200_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ́?"),
        (None, long_text, "en"),
        *[(4, "и на")] * 2,
    ]
    docs_df = add_colliding_columns(documents(spark, rows), "score", "LANG_PRED")

    predictions_df = identify_languages(docs_df, model).drop("text")

    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "round(score)"
    ) == [
        (None, "de", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "ru", 1),
        (4, "ru", 1),
    ]
    filtered_rows = collect_dicts(filter_by_language(docs_df, model, wanted=["de"]))
    assert [(row["doc_id"], row["lang"], row["score"]) for row in filtered_rows] == [
        (None, "de", "mine")
    ]
    assert_colliding_columns_preserved(filtered_rows)


def random_words(alphabet, num_words, word_length, seed=0):
    """Generate synthetic words from characters sampled at random from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=word_length)) for _ in range(num_words)
    )


def test_unknown_languages_are_rejected_regardless_of_length(spark, model):
    known_lang_texts = [
        generate_text(70, num_words, lang)
        for lang in LANGUAGES
        for num_words in (1, 2, 30, 3000)
    ]
    unknown_lang_texts = [
        random_words(alphabet, num_words, 6)
        for alphabet in (string.ascii_lowercase, "αβγδεζηθικλμ")
        for num_words in (20, 20_000)
    ]
    docs_df = documents(spark, enumerate(known_lang_texts + unknown_lang_texts))

    filtered_rows = collect_sorted_tuples(filter_by_language(docs_df, model), "doc_id")

    assert filtered_rows == [(doc_id,) for doc_id in range(len(known_lang_texts))]
    assert filter_by_language(docs_df, model, min_familiarity=0).count() > len(
        known_lang_texts
    )


def test_familiarity_uses_single_characters_for_large_character_sets(spark):
    ideographs = [chr(0x4E00 + offset) for offset in range(500)]
    zh_training_rows = [
        (seed, random_words(ideographs, 20, 12, seed), "zh") for seed in range(20)
    ]
    extended_model = fit_language_model(
        documents(spark, TRAINING_ROWS + zh_training_rows)
    )
    docs_df = documents(
        spark, [(1, random_words(ideographs, 50, 12, seed=99)), (2, "the ωω ωω ωω")]
    )

    predictions_df = identify_languages(docs_df, extended_model)

    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "round(familiarity, 1)"
    ) == [
        (1, "zh", 1.0),
        (2, "en", 0.4),
    ]


def test_ties_resolve_to_language_with_more_documents(spark):
    docs_df = documents(
        spark, [(1, "same", "aa"), (2, "same", "zz"), (3, "same", "zz")]
    )

    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))

    assert set(collect_sorted_tuples(predictions_df, "lang_pred", "score")) == {
        ("zz", 0.5)
    }


def test_model_respects_max_entries(spark):
    small_model = fit_language_model(
        documents(spark, TRAINING_ROWS), sample_documents=8, max_entries=900
    )

    predictions_df = identify_languages(
        documents(spark, [(0, generate_text(77, 40, "de"))]), small_model
    )

    assert len(small_model.features) <= 900
    assert collect_sorted_tuples(predictions_df, "lang_pred") == [("de",)]


def test_empty_input_or_empty_model_identifies_no_language(spark, model):
    empty_model = fit_language_model(documents(spark, []))

    assert collect_dicts(identify_languages(documents(spark, []), model)) == []
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "word")]), empty_model), "lang_pred"
    ) == [("und",)]
