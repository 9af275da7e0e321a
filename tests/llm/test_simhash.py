"""Test SimHash fingerprints and vantage-point trees against reference implementations."""

import numpy as np
import pytest
import xxhash

from hitledger.llm import queries, simhash
from hitledger.llm.components import UnionFind
from hitledger.llm.vantage import ShardTree, find_pairs_within_radius
from tests.llm.support import (
    make_corpus_df,
    collect_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    reference_component_ids,
)
from tests.support import sort_rows, rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_close_pairs(points, radius):
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
            )
        )
    )


def reference_groups(docs):
    doc_ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    return zip(
        doc_ids,
        fingerprints,
        reference_component_ids(
            doc_ids, reference_close_pairs(np.array(fingerprints, np.uint64), 2)
        ),
    )


def generate_clustered_points():
    """Generate 64-bit points, with a third in one dense cluster and the rest in nearby pairs."""
    rng = np.random.default_rng(0)
    points = rng.integers(1 << 64, size=1500, dtype=np.uint64).repeat(
        [1500] + [2] * 1499
    )
    for _ in range(3):
        flips, bit_positions = (
            rng.integers(bound, size=len(points), dtype=np.uint64) for bound in (2, 64)
        )
        points ^= flips << bit_positions
    return points


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_radius_search_matches_brute_force(radius):
    points = generate_clustered_points()
    assert {
        pair
        for batch in find_pairs_within_radius(points, radius)
        for pair in zip(*batch)
    } == reference_close_pairs(points, radius)


def test_shard_tree_colocates_close_points_and_splits_dense_cluster():
    points = np.unique(generate_clustered_points())
    shard_ids, routed_points = map(
        np.concatenate, zip(*ShardTree.fit(points[::4], 2, 64).route(points))
    )
    shards_by_point = [set(shard_ids[routed_points == point]) for point in points]
    assert all(
        shards_by_point[left] & shards_by_point[right]
        for left, right in reference_close_pairs(points, 2)
    )
    assert np.bincount(shard_ids).max() < 500


def test_union_find_resolves_long_chains():
    union_find = UnionFind(5000)
    nodes = np.random.default_rng(0).permutation(np.arange(1, 5000))
    union_find.link(nodes[1:], nodes[:-1])
    assert union_find.roots(np.arange(5000)).tolist() == [0] + [1] * 4999


def test_groups_merge_across_shards(spark):
    points = generate_clustered_points()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(points.view(np.int64).tolist())), "doc_id long, fingerprint long"
    )
    expected = reference_component_ids(
        list(range(len(points))), reference_close_pairs(points, 2)
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, shard_size=300)
    assert rows(groups_df, "doc_id", "component_id") == sort_rows(enumerate(expected))


def test_deduplicates_edge_case_and_long_texts(spark):
    long_text = generate_text(1, 80_000)
    docs = make_edge_case_rows(
        [
            long_text,
            "Two words",
            "two\x0bWORDS",
            "four words tie bits",
            long_text + " and more",
            "a a a " * 70_000,
        ]
    )
    groups = rows(
        simhash.find_near_duplicates(make_corpus_df(spark, docs)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in groups
    ) == sort_rows(reference_groups(docs))

    deduplicated = collect_documents(
        simhash.drop_near_duplicates(make_corpus_df(spark, docs))
    )
    assert deduplicated == sort_rows(
        {
            row
            for row, (doc_id, _, component) in zip(docs, reference_groups(docs))
            if doc_id == component
        }
    )
    assert {0, 1} <= dict(deduplicated).keys() and not {2, 4, None} & dict(
        deduplicated
    ).keys()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_documents(simhash.drop_near_duplicates(make_corpus_df(spark, []))) == []
    )


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    groups = reference_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    )
    expected = sort_rows(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in groups
    )
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected
