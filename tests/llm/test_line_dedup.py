"""Test line deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hitledger.llm import queries
from hitledger.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    apply_keep_bitmap,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_documents,
    run_corpus_sql,
)
from tests.support import assert_same_table, sort_rows, rows

FOOTER = "twenty code points é"


def dedup_key(line):
    return line.encode().strip().lower().decode()


@pytest.mark.parametrize("min_docs", [1, 3, 6])
def test_keeps_repeated_lines_only_in_document_with_highest_id(spark, min_docs):
    rng = random.Random(min_docs)
    line_pool = [f"Line number {number} of the stock" for number in range(150)]
    line_pool += [
        FOOTER,
        f" \t{FOOTER}\r\x0b",
        FOOTER.title(),
        FOOTER[1:],
        " " + FOOTER,
        "",
    ] * 12
    docs = {
        doc_id: rng.choices(line_pool, k=rng.choice([1, 3, 5, 70]))
        for doc_id in range(-15, 15)
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in docs.items():
        for line in lines:
            doc_ids_by_key[dedup_key(line)].add(doc_id)

    def should_keep(doc_id, line):
        return (
            len(dedup_key(line)) < 20
            or len(doc_ids_by_key[dedup_key(line)]) < min_docs
            or doc_id == max(doc_ids_by_key[dedup_key(line)])
        )

    result_df = drop_repeated_lines(
        make_corpus_df(spark, ((n, "\n".join(lines)) for n, lines in docs.items())),
        20,
        min_docs,
    )
    assert collect_documents(result_df) == sort_rows(
        (n, "\n".join(line for line in docs[n] if should_keep(n, line))) for n in docs
    )


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = [f"a line of its own, number {number}" for number in range(50_000)]
    lines[0] = lines[63] = lines[49_985] = FOOTER
    bitmaps_df = build_keep_bitmaps(
        make_corpus_df(
            spark,
            [
                (1, "\n".join(lines)),
                (2, FOOTER),
                (3, f"{FOOTER}\n{FOOTER}\n"),
                (4, None),
            ],
        )
    )
    assert rows(bitmaps_df, "doc_id", "n_lines", "n_dropped", "keep") == [
        (1, 50_000, 3, [(0, 2**63 - 2), (781, ~2)]),
        (2, 1, 1, [(0, ~1)]),
        (3, 3, 0, []),
        (4, 1, 0, []),
    ]


@pytest.mark.parametrize(
    "dropped", [[64], [0, 63, 64, 127, 128], [200, 999], range(0, 1000, 7)]
)
def test_sparse_bitmap_keeps_lines_outside_stored_words(spark, dropped):
    lines = [str(number) for number in range(1000)]
    bitmap = {}
    for index in dropped:
        bitmap[index // 64] = bitmap.get(index // 64, -1) ^ (
            -(2**63) if index % 64 == 63 else 1 << index % 64
        )
    schema = "text string, entries array<struct<number: int, word: long>>"
    doc_df = spark.createDataFrame([("\n".join(lines), list(bitmap.items()))], schema)
    (filtered_text,) = doc_df.select(
        apply_keep_bitmap(doc_df.text, F.map_from_entries("entries"))
    ).first()
    assert filtered_text.split("\n") == [
        line for line in lines if int(line) not in dropped
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 10))
    duplicates = [(1, FOOTER), (1, FOOTER), (2, FOOTER), (2, FOOTER)]
    assert collect_documents(
        drop_repeated_lines(make_corpus_df(spark, duplicates + edge_case_rows))
    ) == sort_rows(duplicates + edge_case_rows)
    result_df = drop_repeated_lines(
        make_corpus_df(
            spark, [*duplicates, (None, f"own\n{FOOTER}"), (None, "other\ntext")]
        )
    )
    assert collect_documents(result_df) == sort_rows(
        [(1, ""), (1, ""), *duplicates[2:], (None, "own"), (None, "other\ntext")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_documents(drop_repeated_lines(make_corpus_df(spark, []))) == []


def test_sample_matches_reference_sql_without_python_udfs(
    spark, sample_dir, runs_python
):
    report_df = queries.repeated_line_report(spark, sample_dir)
    assert_same_table(report_df, run_corpus_sql(sample_dir, queries.REPEATED_LINES_SQL))
    assert not runs_python(report_df)
