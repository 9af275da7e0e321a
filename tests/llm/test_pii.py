"""Test PII detection with regex patterns, the conditional random field (CRF) and both combined. All PII is synthetic."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitledger.llm import crf, pii, queries
from hitledger.llm.crf import ChainCrf
from hitledger.llm.pii_examples import generate_synthetic_examples
from hitledger.llm.pii_patterns import find_pattern_spans
from hitledger.llm.texts import TextBatch
from tests.llm.support import (
    make_corpus_df,
    collect_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import sort_rows, rows


def extract_digits(found):
    return re.sub("[^0-9]", "", found)


def passes_luhn(found):
    doubled = "".join(
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(found)))
    )
    return 14 <= len(extract_digits(found)) <= 19 and sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(extract_digits(found)) <= 15,
    ),
}
TEXT_FRAGMENTS = ["a@b.c", "@", ".", "_", "-", " ", "+", "(", "x", "é", "٣"]
TEXT_FRAGMENTS += ["0", "1.2.", "255", "256", "4111111111111111", "+49 30"]


def reference_spans(text):
    rules = REFERENCE_RULES.items()
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(generate_synthetic_examples(spark))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_non_matching_input_avoids_catastrophic_backtracking():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "7" * 500_000 + ".1.2.3 " + "7" * 500_000
        )
        == []
    )


@pytest.mark.parametrize("stickiness", [0, 3, 100])
def test_chunked_decoding_matches_full_sequence_decoding(monkeypatch, stickiness):
    rng = np.random.default_rng(stickiness)
    crf_model = ChainCrf(
        rng.normal(size=(30_000, 4)), rng.normal(size=(4, 4)) + stickiness * np.eye(4)
    )
    lengths = np.array([1, 2, 3, 4, 5, 99, 100, 101, 5000, 1])
    features = rng.integers(30_000, size=(3, lengths.sum()))
    monkeypatch.setattr(crf, "_LONG_SEQUENCE", lengths.max())
    unchunked_tags = crf_model.decode(features, lengths)
    monkeypatch.setattr(crf, "_LONG_SEQUENCE", 1)
    assert crf_model.decode(features, lengths).tolist() == unchunked_tags.tolist()


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf_model = ChainCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 5, 2])
    features = rng.integers(9, size=(2, lengths.sum()))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(
        crf_model.emissions[features].sum(axis=0), lengths.cumsum()[:-1]
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        path_scores = scores[range(len(scores)), paths].sum(axis=1)
        path_scores += crf_model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_tags += paths[path_scores.argmax()].tolist()
        marginals.append(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert crf_model.decode(features, lengths).tolist() == best_tags
    for actual, expected in zip(
        crf_model.expectations(features, lengths),
        (np.concatenate(marginals), transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_span_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, rows=1000, seed=99).collect()
    predictions = model.tag(TextBatch(pa.array([example.text for example in examples])))
    predicted_spans = {
        (n, *span) for n, spans in enumerate(predictions) for span in spans
    }
    true_spans = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted_spans & true_spans) > 0.9 * max(
        len(predicted_spans), len(true_spans)
    )


def test_combines_model_and_pattern_spans_in_edge_case_and_long_texts(spark, model):
    pii_text = (
        "😀 Write to Dr. Vexa Quorlin at vq@example.org or call 555-010-4477.\n"
        + f'token = "{"3fa9" * 10}"'
    )
    expected = [
        ("name", "Vexa Quorlin"),
        ("email", "vq@example.org"),
        ("telephone", "555-010-4477"),
    ]
    expected.append(("secret", "3fa9" * 10))
    doc_rows = make_edge_case_rows(
        [pii_text, generate_text(1, 100), f"{generate_text(2, 50_000)} {pii_text}"]
    )
    detections = rows(pii.detect_pii(make_corpus_df(spark, doc_rows), model))
    assert len(detections) == len(doc_rows)
    for doc_id, pattern_spans, spans in detections:
        text = dict(doc_rows)[doc_id]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == expected * (doc_id in (0, 2))
        assert pattern_spans == spans[1:2]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark, model):
    long_text = generate_text(1, 200_000)
    input_texts = [
        "é a@example.org, 192.0.2.1",
        "x 192.0.2.1@example.org y",
        f"{long_text} 4111 1111 1111 1111",
    ]
    expected = ["é [EMAIL], [IP]", "x [EMAIL] y", f"{long_text} [CARD]"]
    assert collect_documents(
        pii.redact_pii(make_corpus_df(spark, make_edge_case_rows(input_texts)), model)
    ) == sort_rows(make_edge_case_rows(expected))
    assert rows(pii.redact_pii(make_corpus_df(spark, []), model)) == []


def test_handles_empty_inputs(spark, model):
    assert rows(pii.detect_pii(make_corpus_df(spark, []), model)) == []
    for examples in ([], [(None, None), ("a b", [(None, 0, 1), ("name", None, 1)])]):
        empty_model = pii.train_pii_model(
            spark.createDataFrame(examples, f"text string, spans {pii.SPANS_TYPE}")
        )
        assert empty_model.tag(TextBatch(pa.array(["Dr. Vexa Quorlin", ""]))) == [
            [],
            [],
        ]
    assert model.tag(TextBatch(pa.array(["", " "]))) == [[], []]


def test_sample_has_all_pattern_spans_and_few_false_positives(spark, sample_dir):
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")
    }
    report = queries.personal_data_report(spark, sample_dir).toArrow()
    assert rows(report, "doc_id", "n_email", "n_ip", "n_card", "n_phone") == sort_rows(
        (
            doc_id,
            *(
                sum(span[0] == kind for span in reference_spans(text))
                for kind in REFERENCE_RULES
            ),
        )
        for doc_id, text in text_by_id.items()
    )
    spans_by_id = dict(rows(report, "doc_id", "spans"))
    for doc_id, text in text_by_id.items():
        assert {":".join(map(str, span)) for span in reference_spans(text)} <= set(
            spans_by_id[doc_id].split(",")
        )
        assert "secret" in spans_by_id[doc_id] or 'token = "' not in text
    assert (
        np.mean(
            [
                bool(spans_by_id[doc_id])
                for doc_id, text in text_by_id.items()
                if not extract_digits(text)
            ]
        )
        < 0.005
    )
