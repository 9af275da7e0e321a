"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so exact copies add no search cost. A vantage-point tree partitions
the distinct fingerprints into overlapping shards, and each shard is searched with its own local tree.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.llm.components import UnionFind, with_component_ids
from hitledger.llm.keys import (
    ROW_KEY,
    semi_join_documents,
    explode_salts,
    salt,
    salt_bitmap,
    text_hash,
    without,
)
from hitledger.llm.texts import TextBatch, map_texts
from hitledger.llm.vantage import ShardTree, find_pairs_within_radius
from hitledger.session import get_shuffle_partitions
from hitledger.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_SAMPLE_PER_SHARD = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
                for offset in range(width)
            )
        )
        hashes = b"".join(
            [digest(shingle, _SEED) for shingle in map(b" ".join, shingles)]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _to_uint64(nodes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return nodes.to_numpy().view(np.uint64)


def _fit_shards(
    nodes: DataFrame, max_distance: int, shard_size: int, max_sample: int
) -> ShardTree:
    sample_size = min(
        max_sample,
        _SAMPLE_PER_SHARD
        * math.ceil((num_nodes := max(nodes.count(), 1)) / shard_size),
    )
    in_sample = F.pmod(F.xxhash64("node"), F.lit(num_nodes)) < sample_size
    sample = nodes.filter(in_sample).select("node").limit(max_sample).toArrow()["node"]
    return ShardTree.fit(np.sort(_to_uint64(sample)), max_distance, _SAMPLE_PER_SHARD)


def _find_spanning_edges(nodes: DataFrame, tree: ShardTree) -> DataFrame:
    """Return edges that span the near-duplicate components, with at most one edge per fingerprint and shard."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, points in tree.route(_to_uint64(batch["node"])):
                yield pa.record_batch(
                    {"shard": shard_ids, "node": points.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["node"].to_numpy())
        union_find = UnionFind(len(points))
        for left, right in find_pairs_within_radius(
            points.view(np.uint64), tree.radius
        ):
            union_find.link(left, right)
        roots = points[union_find.roots(np.arange(len(points)))]
        return pa.table(
            {"source": points[points != roots], "target": roots[points != roots]}
        )

    sharded_nodes = nodes.select("node").mapInArrow(
        assign_shards, "shard long, node long"
    )
    # Shards are small but compute-heavy, so set the partition count explicitly rather than by data size.
    shards = sharded_nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(find_shard_edges, "source long, target long")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    shard_size: int = 20_000,
    max_sample: int = 1_000_000,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    The input needs a `doc_id` and a 64-bit `fingerprint`. The search is exact: every pair within
    Hamming distance `max_distance` is connected. Shards hold about `shard_size` fingerprints and
    are fitted on a sample of at most `max_sample`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    salted_rows = materialize(fingerprints).withColumns(
        {"node": F.col("fingerprint"), "salt": salt("doc_id")}
    )
    nodes = materialize(
        salted_rows.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), salt_bitmap()
        )
    )
    edges = _find_spanning_edges(
        nodes, _fit_shards(nodes, max_distance, shard_size, max_sample)
    )
    components = explode_salts(with_component_ids(nodes, edges))
    return salted_rows.join(components, ["node", "salt"]).select(
        *fingerprints.columns, "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint` and `component_id` for each row of `docs`.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms one shingle, and long texts are not truncated. Null and blank texts
    have fingerprint zero, which is matched like any other. Tied bits resolve to 0. Duplicate rows
    are preserved. Rows with a null id are grouped normally, but `component_id` is null only if the
    component has no other id. Other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: TextBatch) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.strings.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return group_fingerprints(
        map_texts(
            docs, compute_fingerprints, "fingerprint long", ["doc_id", text_hash()]
        ),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` group, preserving all columns.

    Duplicate rows of that document are reduced to one. Distinct texts that share its id are all kept.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    row_counts = groups.groupBy(
        *ROW_KEY, F.expr("doc_id <=> component_id").alias("stays")
    ).count()
    duplicates = materialize(row_counts.filter("NOT stays OR count > 1"))
    return without(docs, duplicates).union(
        semi_join_documents(docs, duplicates.filter("stays")).dropDuplicates(
            ["doc_id", "text"]
        )
    )
