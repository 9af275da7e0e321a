"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import random
import re

import pytest

from hitledger.llm import queries
from hitledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_corpus_df,
    collect_documents,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sort_rows, rows

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, items, window_words, shingle_words, min_containment):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        for window in (
            item_words[start : start + window_words]
            for start in range(max(len(item_words) - window_words + 1, 1))
        ):
            width = min(shingle_words, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(doc_words) - len(window) + 1):
                n_shared = sum(
                    doc_words[start + offset :][:width] == window[offset:][:width]
                    for offset in offsets
                )
                if n_shared >= math.ceil(min_containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("rule", [(10, 5, 1.0), (6, 2, 1.0), (9, 2, 0.75)], ids=str)
def test_finds_all_matches_in_small_vocabulary_texts(spark, rule):
    rng = random.Random(7)

    def make_text(length):
        return "".join(
            rng.choice("aAbbbÉé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    items = [(n, make_text(length)) for n, length in enumerate([3, 7, 10, 11, 25, 25])]
    items += [
        items[2],
        (None, make_text(4)),
        (8, None),
        (9, "?!"),
        (10, "X"),
        (11, items[4][1]),
    ]
    doc_rows = make_edge_case_rows(
        make_text(rng.randrange(30))
        + rng.choice(items[:6])[1][n % 3 * 6 :]
        + make_text(n % 4)
        for n in range(60)
    )
    result_df = find_contamination(
        make_corpus_df(spark, doc_rows), make_benchmark_df(spark, items), *rule
    )
    assert rows(result_df, *COLUMNS) == sort_rows(
        (doc_id, *reference_contamination(text, items, *rule))
        for doc_id, text in doc_rows
    )


def test_ignores_nine_word_overlap_but_flags_ten_at_end_of_long_text(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    doc_rows = [
        (1, item_text[:44]),
        (2, f"{generate_text(1, 300_000)} {item_text.upper()[4:]}"),
        (2, "shares the id"),
        (None, None),
    ]
    docs_df = make_corpus_df(spark, doc_rows)
    benchmark_df = make_benchmark_df(spark, [(5, item_text)])
    expected = [(1, 9, 0, []), (2, 300_010, 10, [5]), (2, 3, 0, []), (None, 0, 0, [])]
    assert rows(find_contamination(docs_df, benchmark_df), *COLUMNS) == sort_rows(
        expected
    )
    assert collect_documents(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        [doc_rows[0], *doc_rows[2:]]
    )


def test_handles_empty_inputs(spark):
    assert rows(
        find_contamination(
            make_corpus_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        *COLUMNS,
    ) == [(1, 2, 0, [])]
    assert (
        rows(
            find_contamination(
                make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
            )
        )
        == []
    )


def test_sample_matches_reference_sql_without_python_udfs(
    spark, sample_dir, runs_python
):
    report_df = queries.contamination_report(spark, sample_dir)
    assert_same_table(report_df, run_corpus_sql(sample_dir, queries.CONTAMINATION_SQL))
    assert report_df.filter("contaminated").count() and not runs_python(report_df)
