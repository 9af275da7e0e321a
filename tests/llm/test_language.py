"""Test language identification on held-out documents and edge-case input."""

import numpy as np
import pytest

from hitledger.llm import language, queries
from tests.llm.support import (
    make_corpus_df,
    collect_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

# Synthetic languages with real language codes: two closely related pairs, plus one language with no family.
SYLLABLES = {
    "de": "ein sch ung ver ge ich",
    "nl": "ein sch ung ver ge ijk",
    "es": "la ra do que mi ción",
    "pt": "la ra do que mi ção",
    "zz": "ку ша ло ты",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_df(spark, records):
    return with_conflicting_columns(spark.createDataFrame(records, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (n, generate_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    examples += [
        (n, generate_text(n, 80, SYLLABLES["de"]), "de") for n in range(100, 1100)
    ]
    examples += [
        examples[0],
        (None, None, "xx"),
        (1, "123", "yy"),
        (2, "no label", None),
    ]
    return language.train_language_model(
        make_labelled_df(spark, examples), max_rows=200
    )


def test_model_groups_by_family_and_sampling_keeps_rare_languages(model):
    assert model.families.classes.tolist() == ["germanic", "romance", "zz"]
    languages_by_family = {
        family: classifier.classes.tolist()
        for family, classifier in model.languages.items()
    }
    assert languages_by_family == {
        "germanic": ["de", "nl"],
        "romance": ["es", "pt"],
        "zz": ["zz"],
    }


def test_distinguishes_related_languages_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    doc_rows = [
        (n, generate_text(5000, 60, syllables).upper())
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    doc_rows += [
        doc_rows[0],
        (
            None,
            generate_text(1, 500, SYLLABLES["de"])
            + generate_text(2, 200_000, SYLLABLES["pt"]),
        ),
    ]
    non_alphabetic_rows = [(10, None), (11, ""), (12, "12 + 3 😀")]
    docs_df = make_corpus_df(spark, doc_rows + non_alphabetic_rows)
    predictions = rows(language.identify_languages(docs_df, model))
    expected = [
        *enumerate(SYLLABLES),
        (0, "de"),
        (None, "pt"),
        (10, "und"),
        (11, "und"),
        (12, "und"),
    ]
    assert sort_rows(row[:2] for row in predictions) == sort_rows(expected)
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score in predictions
    )

    assert collect_documents(language.filter_by_language(docs_df, model)) == sort_rows(
        doc_rows
    )
    assert collect_documents(
        language.filter_by_language(docs_df, model, wanted=["nl"])
    ) == [doc_rows[1]]
    assert (
        collect_documents(language.filter_by_language(docs_df, model, min_score=1.0))
        == []
    )


def test_handles_empty_inputs(spark, model):
    assert rows(language.identify_languages(make_corpus_df(spark, []), model)) == []
    empty_model = language.train_language_model(make_labelled_df(spark, []))
    assert rows(
        language.identify_languages(make_corpus_df(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0)]


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents")
    predictions = rows(queries.language_predictions(spark, sample_dir))
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predictions if is_held_out
    }
    assert (
        np.mean(
            [
                held_out[doc["doc_id"]] == doc["lang"]
                for doc in docs
                if doc["doc_id"] in held_out
            ]
        )
        > 0.98
    )

    masked_rows = [
        (doc["doc_id"], doc["text"], "xx" if doc["doc_id"] in held_out else doc["lang"])
        for doc in docs
    ]
    spark.createDataFrame(masked_rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(queries.language_predictions(spark, str(tmp_path))) == predictions
