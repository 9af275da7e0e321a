"""Iterative graph algorithms over edge DataFrames with `source` and `target` columns.

Intermediate results are checkpointed to shared storage, so plans stay short and executor loss costs only a few iterations.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitledger.session import get_shuffle_partitions
from hitledger.sources.scratch import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metric,
    new_folder,
)

_TELEPORT_NODE_ID = -1
_HOPS_PER_SHARD = 100_000
_ITERATIONS_PER_CHECK = 8
_LEVELS_PER_PRUNING = 8


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return `node` and `root` for the connected components within each partition.

    Edges are partitioned by endpoint, with high-degree nodes split across tasks as needed. The root is
    the node with the lowest seeded hash, so contraction removes a constant fraction of nodes on any graph.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        if not partition_batches:
            return
        table = pa.Table.from_batches(partition_batches)
        endpoints = pa.concat_arrays(
            table["source"].chunks + table["target"].chunks
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[indices] = np.concatenate(
            [table["source_hash"].to_numpy(), table["target_hash"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        local_edges = np.argsort(hash_order)[indices].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (local_edges := local_edges[:, local_edges[0] != local_edges[1]]).size:
            np.minimum.at(parent, local_edges.max(axis=0), local_edges.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            local_edges = parent[local_edges]
        yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "root"])

    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.selectExpr(
            "inline(array(struct(source, target), struct(target AS source, source AS target)))"
        )
        .hint("rebalance", "source")
        .withColumns(
            {
                f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("source", "target")
            }
        )
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected graph and its `component`, identified by a representative node.

    Each task contracts the subgraph in its partition. When a node gets different roots in different
    partitions, those roots are connected in the next, smaller graph. The number of iterations is
    logarithmic in the number of nodes, regardless of the graph's diameter.
    """
    contractions = []
    for seed in itertools.count():
        # A node has at most one root per partition, which bounds the size of the collected set.
        roots = materialize(
            _find_local_components(edges, seed)
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
        )
        contractions.append(
            roots.select("node", F.array_min("roots").alias("component"))
        )
        multi_root_nodes = roots.filter(F.size("roots") > 1)
        if multi_root_nodes.isEmpty():
            break
        root_edges = multi_root_nodes.select(
            F.array_min("roots").alias("source"), F.explode("roots").alias("target")
        )
        edges = root_edges.filter("source != target").distinct()

    components = contractions.pop()
    for contraction in reversed(contractions):
        component_mapping = components.toDF("component", "merged_into")
        components = contraction.join(
            component_mapping, "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return components


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probabilities (`chance`) between node ids. Random jumps go through a virtual teleport node.

    A node with a very high out-degree forwards its score to replicas, numbered from 1 in `shard`, that each
    handle a bounded subset of its transitions. The teleport node has a self-loop with probability 0.5, which
    makes the walk aperiodic. Neither changes the ratios between the converged scores of the real nodes.
    """
    teleport = nodes.sparkSession.range(
        _TELEPORT_NODE_ID, _TELEPORT_NODE_ID + 1, numPartitions=1
    )
    teleport_shards = math.ceil(node_count / _HOPS_PER_SHARD)
    links = (
        edges.join(nodes.alias("a"), F.col("source") == F.col("a.node"))
        .join(nodes.alias("b"), F.col("target") == F.col("b.node"))
        .selectExpr("a.id", "a.shards", "b.id", f"{damping}D * weight / a.out")
    )
    to_teleport = nodes.selectExpr(
        "id", "shards", str(_TELEPORT_NODE_ID), f"IF(out > 0, 1 - {damping}D, 1)"
    )
    from_teleport = nodes.selectExpr(
        str(_TELEPORT_NODE_ID), str(teleport_shards), "id", f"0.5D / {node_count}"
    )
    self_loop = teleport.selectExpr("id", str(teleport_shards), "id", "0.5D")
    columns = ("source", "shards", "target", "chance")
    transitions = reduce(
        DataFrame.union,
        [df.toDF(*columns) for df in (links, to_teleport, from_teleport, self_loop)],
    )
    shard_sql = "IF(shards > 1, pmod(xxhash64(target), shards) + 1, 0) AS shard"
    sharded = (
        nodes.select("id", "shards")
        .union(teleport.selectExpr("id", str(teleport_shards)))
        .filter("shards > 1")
    )
    to_shards = sharded.selectExpr(
        "id", "0L", "id", "explode(sequence(1L, shards))", "1D"
    )
    return transitions.selectExpr(
        "source", shard_sql, "target", "0L AS target_shard", "chance"
    ).union(to_shards)


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run one power iteration. It needs a single shuffle because the output is co-partitioned with `transitions`."""
    contribs = transitions.join(scores.hint("shuffle_hash"), ["source", "shard"])
    return (
        contribs.groupBy("target", "target_shard")
        .agg(F.expr("sum(score * chance)"))
        .toDF("source", "shard", "score")
    )


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    from_teleport = transitions.filter(
        f"source = {_TELEPORT_NODE_ID} AND target_shard = 0"
    )
    scores = from_teleport.select("target", "target_shard", "chance").toDF(
        "source", "shard", "score"
    )
    # A transition routed through a shard takes two iterations.
    worst_case_rate = max(damping, 0.5) ** (_ITERATIONS_PER_CHECK / 2)
    prev_delta = 0.0
    while True:
        prev_scores = scores.filter("shard = 0").withColumnRenamed("score", "before")
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = _propagate_scores(transitions, scores)
        joined = scores.join(prev_scores, ["source", "shard"], "left")
        checkpoint, delta = materialize_with_metric(
            joined, F.expr("sum(abs(score - before))")
        )
        scores = checkpoint.drop("before")
        rate = (
            min(delta / prev_delta, worst_case_rate) if prev_delta else worst_case_rate
        )
        if delta * rate / (1 - rate) < tolerance:
            return scores.filter(f"shard = 0 AND source != {_TELEPORT_NODE_ID}")
        prev_delta = delta


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` and its PageRank `score`, following edges in proportion to `weight`.

    The walk teleports to a random node with probability 1 - `damping`, and always from a dangling node.
    Transitions are partitioned once and only scores are shuffled. The scores sum to 1. Iteration
    stops when their L1 error, estimated from the convergence rate, is below `tolerance`.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_with_count(
        edges.selectExpr(
            "stack(2, source, double(weight), target, NULL) AS (node, weight)"
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("out"),
            F.expr(f"count(weight) div {_HOPS_PER_SHARD} + 1 AS shards"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    if not node_count:
        return nodes.selectExpr("node", "out AS score")

    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    with cached(
        transitions.repartition(
            get_shuffle_partitions(edges.sparkSession), "source", "shard"
        )
    ) as partitioned:
        scores = _iterate_until_converged(partitioned, damping, tolerance)
    total = scores.select(F.sum("score")).scalar()
    return nodes.join(scores, F.col("id") == F.col("source")).select(
        "node", (F.col("score") / total).alias("score")
    )


def hop_distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return each reachable `node` and its `depth`, the shortest directed path length from any `node` in `start`.

    Runs a breadth-first search with no depth limit. `edges` is read once per level, so materialize it first.
    Edges to visited nodes are pruned every few levels, which keeps a long tail of iterations cheap.
    """
    spark = edges.sparkSession
    folder = new_folder(spark, "levels")
    frontier = start.select("node").distinct()
    for depth in itertools.count():
        level, level_size = materialize_with_count(
            frontier.withColumn("depth", F.lit(depth)), f"{folder}/{depth}"
        )
        visited = spark.read.schema(level.schema).parquet(
            folder, recursiveFileLookup=True
        )
        if not level_size:
            return visited
        if (depth + 1) % _LEVELS_PER_PRUNING == 0:
            edges = materialize(
                edges.join(visited, F.col("target") == F.col("node"), "anti")
            )
        successors = edges.join(
            level, F.col("source") == F.col("node"), "semi"
        ).selectExpr("target AS node")
        frontier = successors.distinct().join(visited, "node", "anti")
