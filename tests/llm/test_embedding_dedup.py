"""Test the grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from hitledger.llm import embedding_dedup, queries
from hitledger.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.support import (
    run_corpus_sql,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_table, sort_rows, rows


def make_embeddings_df(spark, records):
    df = spark.createDataFrame(
        records, "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(df.repartition(3))


def reference_dedup(vectors, labels, min_cosine):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_component_ids(
        list(range(len(normalized))), zip(*np.nonzero(adjacency))
    )
    return sort_rows(
        (n, int(adjacency[n].sum()), component, component == n)
        for n, component in enumerate(components)
    )


@pytest.mark.parametrize(
    "width, block_rows", [(4, 12), (24, 700)], ids=["many-levels", "large-blocks"]
)
def test_finds_each_similar_pair_exactly_once(spark, width, block_rows):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(1500, width))
    vectors[:500] = vectors[0] + rng.normal(size=(500, width)) * 0.13
    vectors[500:560] = vectors[1]
    vectors *= rng.choice([1, 1, 250], (1500, 1))
    labels = (rng.random(1500) < 0.2).astype(int)
    embeddings_df = make_embeddings_df(
        spark, list(zip(range(1500), vectors.tolist(), labels.tolist()))
    )
    assert rows(
        find_embedding_duplicates(embeddings_df, 0.98, block_rows=block_rows)
    ) == reference_dedup(vectors, labels, 0.98)


def test_prunes_distant_block_pairs(spark, monkeypatch):
    pair_counts = []
    original_join = embedding_dedup._join_blocks
    monkeypatch.setattr(
        embedding_dedup,
        "_join_blocks",
        lambda *args: pair_counts.append(args[1].count()) or original_join(*args),
    )
    unit_circle_rows = [
        (n, [math.cos(n * math.tau / 400), math.sin(n * math.tau / 400)], 0)
        for n in range(400)
    ]
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, unit_circle_rows),
        math.cos(1.5 * math.tau / 400),
        block_rows=10,
    )
    assert set(rows(result_df, "n_links", "component_id")) == {(2, 0)}
    assert pair_counts[0] < 40 * 41 / 2 / 5


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e300, 0.0], 1),
        (7, [1e-300, -0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons] + [
        (n, 3, 5, n == 5) for n, _, _ in duplicates
    ]
    assert rows(
        find_embedding_duplicates(make_embeddings_df(spark, singletons + duplicates))
    ) == sort_rows(expected)


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0001], 0)]
    )
    assert rows(find_embedding_duplicates(embeddings_df, 0.8)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_near_threshold_pairs_are_resolved_in_double_precision(spark):
    base_angles = np.random.default_rng(1).uniform(0, math.tau, 200).tolist()
    angle_pairs = [
        (angle, angle + math.acos(0.98) + (-1) ** label * 1e-11)
        for label, angle in enumerate(base_angles)
    ]
    records = [
        (2 * label + side, [math.cos(angle), math.sin(angle)], label)
        for label, pair in enumerate(angle_pairs)
        for side, angle in enumerate(pair)
    ]
    actual = rows(
        find_embedding_duplicates(make_embeddings_df(spark, records)),
        "vec_id",
        "n_links",
    )
    assert actual == sort_rows((vec_id, label % 2) for vec_id, _, label in records)


def test_threshold_of_one_matches_only_vectors_with_same_direction(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [
            (1, [1.0, 0.0], 0),
            (2, [3.0, 0.0], 0),
            (3, [-1.0, 0.0], 0),
            (4, [1.0, 1e-6], 0),
        ],
    )
    assert rows(
        find_embedding_duplicates(embeddings_df, 1), "vec_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_duplicates(make_embeddings_df(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.EMBEDDING_GROUPS_SQL)
    assert_same_table(queries.embedding_duplicates(spark, sample_dir), expected)
