"""Test sentence-span deduplication against a sequential, single-pass reference."""

import random

from hitledger.llm import queries
from hitledger.llm.span_dedup import SpanRule, drop_repeated_spans
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text, read_rows
from tests.support import sort_rows, rows


def test_spans_respect_sentence_boundaries_and_word_limits():
    def extract_spans(rule, text):
        return [text[start:end] for _, start, end in rule.spans(text)]

    text = ' Pi is 3.14! "Yes." No\n\n好。Last one'
    assert extract_spans(SpanRule(1, 1, 9), text) == [
        "Pi is 3.14! ",
        '"Yes." ',
        "No\n\n",
        "好。",
        "Last one",
    ]
    expected = [
        "a. b. c. ",
        "b. c. d e f g h. ",
        "c. d e f g h. ",
        "d e f g h. ",
        "d e f g h. i.",
    ]
    assert extract_spans(SpanRule(2, 3, 5), "a. b. c. d e f g h. i.") == expected


def test_removes_sentences_covered_by_any_duplicate_span(spark):
    rng = random.Random(3)
    sentence_pool = [f"Sentence {i} of the stock. " for i in range(5)]
    docs = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(40)]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(docs):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            duplicate_indices.update(range(start, start + 3) if span in seen else ())
            seen.add(span)
        expected.append(
            (
                doc_id,
                "".join(
                    text
                    for i, text in enumerate(sentences)
                    if i not in duplicate_indices
                ),
            )
        )
    result_df = drop_repeated_spans(
        make_corpus_df(spark, enumerate(map("".join, docs))), SpanRule(3, 1, 1000)
    )
    assert rows(result_df, "doc_id", "text") == sort_rows(expected)


def test_handles_edge_cases_and_duplicate_passage_at_end_of_long_text(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 200_000) + "\n"
    double_spaced = passage.replace(" ", "  ")
    docs = [
        (1, passage),
        (1, passage),
        (2, long_text + double_spaced),
        (None, passage),
        (3, "Too short."),
        (4, "Too short."),
    ]
    expected = [(1, passage, 0, [])] * 2 + [
        (3, "Too short.", 0, []),
        (4, "Too short.", 0, []),
    ]
    expected += [
        (
            2,
            long_text,
            len(double_spaced),
            [{"start": len(long_text), "end": len(long_text + double_spaced)}],
        )
    ]
    expected += [(None, "", len(passage), [{"start": 0, "end": len(passage)}])]
    edge_case_docs = list(enumerate(EDGE_CASE_TEXTS, 10))
    result_df = drop_repeated_spans(make_corpus_df(spark, docs + edge_case_docs))
    assert rows(result_df) == sort_rows(
        expected + [(doc_id, text or "", 0, []) for doc_id, text in edge_case_docs]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_repeated_spans(make_corpus_df(spark, []))) == []


def test_removes_duplicate_text_and_leaves_most_sample_documents_unchanged(
    spark, sample_dir
):
    results_by_id = {
        row[0]: row[1:]
        for row in rows(queries.deduplicated_passages(spark, sample_dir))
    }
    first_id_by_text = {}
    for doc in sorted(
        read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        has_repeats, removed_chars, _, text = results_by_id[doc["doc_id"]]
        assert len(text) + removed_chars == len(doc["text"]) and has_repeats == (
            text != doc["text"]
        )
        if (
            first_id_by_text.setdefault(doc["text"], doc["doc_id"]) != doc["doc_id"]
            and len(doc["text"].split()) > 50
        ):
            assert text == ""
    assert sum(row[0] for row in results_by_id.values()) < len(results_by_id) / 3
