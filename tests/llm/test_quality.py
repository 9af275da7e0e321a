"""Test the quality model on held-out labels and edge-case input."""

import numpy as np
import pyarrow as pa
import pytest

from hitledger.llm import quality, queries
from hitledger.llm.boosting import BoostingSettings, fit_boosted_trees
from hitledger.llm.texts import TextBatch
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_and_empty_texts():
    empty_stats, text_stats = quality.compute_text_statistics(
        TextBatch(pa.array(["", "Go go go go!\nA 1\nA 1"]))
    )
    actual = dict(zip(quality.STATISTICS, text_stats))
    expected = {
        "characters": 20,
        "words": 8,
        "lines": 3,
        "distinct_word_share": 5 / 8,
        "top_pair_share": 2 / 7,
    }
    expected |= {
        "top_line_share": 2 / 3,
        "capital_share": 3 / 20,
        "digit_share": 2 / 20,
        "exclamation_share": 1 / 20,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any()


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 2] > 0.6)).astype(int)
    model = fit_boosted_trees(samples[:2000], labels[:2000], BoostingSettings())
    assert ((model.predict(samples[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    for sample in samples[:20]:
        logit = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            logit += leaves[node - len(features)]
        assert model.predict(sample[None])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_scores_every_document_with_edge_case_texts_and_labels(spark):
    # The low-quality texts are synthetic, with similar word counts to the rest so that length does not leak the label.
    texts = [
        generate_text(n, 20 + n % 7 * 10) if n % 2 else "BUY!! " * (20 + n % 7 * 10)
        for n in range(40)
    ]
    texts.append(generate_text(0, 200_000))
    docs_df = make_corpus_df(spark, make_edge_case_rows(texts))
    labels = [(n, n % 2) for n in range(30)] + [
        (0, 0),
        (2, 1),
        (None, 1),
        (31, None),
        (32, 7),
        (999, 0),
    ]
    model = quality.train_quality_model(
        docs_df, with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    scored_rows = rows(quality.score_quality(docs_df, model))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [scores[n] > 0.5 for n in range(30, 40)] == [False, True] * 5
    assert scores[None] == scores[1] and scores[41] == scores[42]


def test_empty_training_set_gives_neutral_score(spark):
    model = quality.train_quality_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert rows(quality.score_quality(make_corpus_df(spark, [(1, "text")]), model)) == [
        (1, 0.5)
    ]
    assert rows(quality.score_quality(make_corpus_df(spark, []), model)) == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    labels = {
        label["doc_id"]: label["quality"] for label in read_rows(sample_dir, "labels")
    }
    predictions = rows(queries.quality_scores(spark, sample_dir))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in predictions
        if is_held_out and doc_id in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        > 0.92
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == predictions
