"""Tests for the quality and language classifiers, evaluated on held-out synthetic texts."""

import random

import pytest

from rosterlake.llm import language_id, quality
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
CORRUPTIONS = [
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [word for word in words[::8] for _ in range(8)],
    lambda words: [f"{word} |" for word in words],
]


def corrupt_text(rng, text):
    return " ".join(rng.choice(CORRUPTIONS)(text.split()))


def generate_graded_texts(rng, count):
    grades = [int(rng.random() < 0.75) for _ in range(count)]
    texts = [
        generate_text(rng, rng.randint(30, 90), rng.choice([*SYLLABLES]))
        for _ in grades
    ]
    return [
        text if grade else corrupt_text(rng, text) for text, grade in zip(texts, grades)
    ], grades


def quality_scores(texts, model):
    scored_df = quality.with_quality_score(make_texts_df(enumerate(texts)), model)
    return [
        row.quality_score
        for row in sorted(scored_df.collect(), key=lambda row: row.doc_id)
    ]


@pytest.fixture(scope="module")
def quality_model():
    texts, grades = generate_graded_texts(random.Random(1), 400)
    rows = [*enumerate([*texts, None]), (None, "no id"), (0, texts[0])]
    labels = [
        *enumerate([*grades, 0]),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (0, grades[0]),
    ]
    return quality.train_quality_model(
        make_texts_df(rows), make_df(labels, LABELS_SCHEMA), sample_rows=300, steps=6000
    )


def test_quality_accuracy_on_held_out_texts(quality_model):
    texts, grades = generate_graded_texts(random.Random(2), 300)
    scores = quality_scores(texts, quality_model)
    assert sum((score >= 0.5) == grade for score, grade in zip(scores, grades)) >= 294


def test_quality_score_uses_full_text_and_ignores_row_order(quality_model):
    rng = random.Random(3)
    clean_text = generate_text(rng, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        f"{clean_text} {corrupt_text(rng, generate_text(rng, 100_000))}",
    ]
    scores = quality_scores(texts, quality_model)
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.5 < scores[-2]
    assert len(set(scores[: len(BLANK_TEXTS)])) == 1
    assert quality_scores(texts[::-1], quality_model)[::-1] == pytest.approx(scores)


def test_quality_score_is_neutral_without_training_labels():
    model = quality.train_quality_model(make_texts_df([]), make_df([], LABELS_SCHEMA))
    assert quality_scores([None, "any text"], model) == [0.5, 0.5]
    assert quality_scores([], model) == []


def make_labelled_df(rows):
    return with_conflicting_columns(
        make_df(rows, "doc_id long, text string, lang string")
    )


def generate_multilingual_texts(rng, count):
    languages = rng.choices([*SYLLABLES], weights=[12, 1, 1, 1, 1, 1], k=count)
    return [
        (doc_id, generate_text(rng, 25, language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier():
    rows = generate_multilingual_texts(random.Random(4), 1000)
    edge_cases = [
        (None, "tion", "en"),
        (2000, None, "xx"),
        (2001, "123", "yy"),
        (2002, "ung", None),
    ]
    # Finnish has no configured family, so it must fall back to a single-language family.
    families = {name: language_id.FAMILIES[name] for name in ("Germanic", "Romance")}
    documents_df = make_labelled_df([*rows, *edge_cases, rows[0]])
    return language_id.train_language_identifier(
        documents_df, families=families, sample_rows=240
    )


def test_small_sample_covers_every_language_in_each_family(identifier):
    by_family = {
        family: [*classifier.classes]
        for family, classifier in identifier.languages.items()
    }
    assert by_family == {
        "Germanic": ["de", "en", "nl"],
        "Romance": ["es", "fr"],
        "fi": ["fi"],
    }


def test_language_accuracy_on_held_out_texts(identifier):
    df = make_labelled_df(generate_multilingual_texts(random.Random(5), 500))
    predictions = language_id.with_language(df, identifier).collect()
    assert sum(row.language.code == row.lang for row in predictions) >= 495
    assert all(0.5 < row.language.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    identifier,
):
    rng = random.Random(6)
    non_alpha_texts = [*BLANK_TEXTS, "12 + 34 = 46!", "🙂 ́"]
    mostly_german = (
        f"{generate_text(rng, 2000, 'fr')} {generate_text(rng, 100_000, 'de')}"
    )
    df = make_texts_df(enumerate([mostly_german, *non_alpha_texts]))
    predictions = (
        language_id.with_language(df, identifier)
        .select("doc_id", "language.*")
        .collect()
    )
    assert bag(row[1:] for row in predictions if row.doc_id) == {
        ("und", 0.0): len(non_alpha_texts)
    }
    assert [row.code for row in predictions if not row.doc_id] == ["de"]
    filtered_df = language_id.filter_by_language_score(df, identifier)
    assert filtered_df.columns == df.columns and bag(
        filtered_df.select("doc_id")
    ) == bag([(0,)])


@pytest.mark.parametrize("rows, code", [([], "und"), ([(1, "only one", "xx")], "xx")])
def test_training_with_zero_or_one_language(rows, code):
    identifier = language_id.train_language_identifier(make_labelled_df(rows))
    result_df = language_id.with_language(make_texts_df([(1, "a text")]), identifier)
    assert result_df.first().language.code == code
    assert language_id.with_language(make_texts_df([]), identifier).collect() == []
