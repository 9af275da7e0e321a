"""Cluster near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least `c` lie within `epsilon = sqrt(2 - 2c)` of each other, as
do their projections onto the leading principal axes. Sorting vectors by their cell in a grid of that
width gives each interval of the sequence a small bounding box. Interval pairs are split recursively and
pruned when their boxes are more than epsilon apart. Spark splits down to blocks of bounded size, then
a single task continues the recursion within each block pair. The join has no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitledger.llm.components import UnionFind, with_component_ids
from hitledger.llm.keys import explode_salts, salt, salt_bitmap, hash128
from hitledger.llm.texts import lists_to_matrix, matrix_to_lists
from hitledger.session import get_shuffle_partitions
from hitledger.sources.scratch import materialize

_GROUP_KEYS = ("label", "width")
_FAN_OUT_BITS = 6
_LEAF_ROWS = 256
# Added to the squared distance threshold so that rounding errors never prune a true match.
_FLOAT64_TOLERANCE = 1e-9
# The equivalent tolerance for single-precision squared distances, applied per term of the sum.
_FLOAT32_TOLERANCE = 1e-6


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which preserves cosines and keeps squares in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_embeddings(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad the embeddings to `width` and normalize them to unit length."""
    padded = np.zeros((len(embeddings), width))
    padded[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    padded = _rescale_vectors(padded)
    return padded / np.linalg.norm(padded, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, axes: int) -> np.ndarray:
    """Return the leading principal axes of the unit vectors as orthonormal columns, computed without sampling."""
    width = vectors.agg(F.max("width")).first()[0] or 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_embeddings(batch["embedding"], width), np.ones(len(batch))]
            )
            sums += augmented.T @ augmented
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(width + 1), "sums": matrix_to_lists(sums)}
            )

    entries = (
        vectors.select("embedding")
        .mapInArrow(accumulate_moments, "row long, sums array<double>")
        .select("row", F.posexplode("sums").alias("column", "part"))
        .groupBy("row", "column")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    sums = np.zeros((width + 1, width + 1))
    sums[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "total"
    ].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes]


def _project_embedding(axes: np.ndarray) -> Column:
    """Project the normalized `embedding` onto `axes`. Recomputing the projection is cheaper than shuffling it."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return matrix_to_lists(_normalize_embeddings(embeddings, len(axes)) @ axes)

    return project("embedding")


def _sort_by_grid_cell(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort the vectors by grid cell and materialize them, adding an increasing `node` id and a `block` id."""
    # The tolerance keeps epsilon large enough for a cell index to fit in a short.
    cell = F.transform(
        "point", lambda coordinate: F.floor(coordinate / epsilon).cast("short")
    )
    with_cells = (
        vectors.withColumn("point", _project_embedding(axes))
        .withColumn("cell", cell)
        .drop("point")
    )
    ordered = with_cells.orderBy(*_GROUP_KEYS, "cell", "key").withColumn(
        "node", F.monotonically_increasing_id()
    )
    materialized = materialize(ordered.drop("cell"))
    # A node id holds the partition id in its upper 31 bits and the row index within it in the lower 33.
    partition_id = F.shiftright("node", 33)
    local_block = F.expr(f"(node & {(1 << 33) - 1}) div {block_rows}")
    blocks_per_partition = (materialized.agg(F.max(local_block)).first()[0] or 0) + 1
    return materialized.withColumn(
        "block", partition_id * blocks_per_partition + local_block
    )


def _boxes(child_boxes: DataFrame, shift: int, axes: int) -> DataFrame:
    """Merge every `2 ** shift` consecutive intervals into one `interval` with a bounding box (`low`, `high`)."""
    return child_boxes.groupBy(
        *_GROUP_KEYS, F.shiftright("interval", shift).alias("interval")
    ).agg(
        F.array(*(F.min(F.col("low")[axis]) for axis in range(axes))).alias("low"),
        F.array(*(F.max(F.col("high")[axis]) for axis in range(axes))).alias("high"),
    )


def _find_candidate_block_pairs(
    projected: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Find the block pairs `a` <= `b` in each group that may contain a match, by splitting intervals top-down."""
    points = projected.selectExpr(
        *_GROUP_KEYS, "block AS interval", "point AS low", "point AS high"
    )
    blocks = materialize(_boxes(points, 0, axes))
    block_id_bits = (blocks.agg(F.max("interval")).first()[0] or 1).bit_length()
    squared_gaps = (
        f"pow(greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0), 2)"
        for i in range(axes)
    )
    is_near = F.expr(" + ".join(squared_gaps)) <= epsilon**2

    pairs = blocks.selectExpr(*_GROUP_KEYS, "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, block_id_bits, _FAN_OUT_BITS)):
        children = _boxes(blocks, shift, axes).withColumn(
            "parent", F.shiftright("interval", _FAN_OUT_BITS)
        )
        for side in "ab":
            side_boxes = children.toDF(
                *_GROUP_KEYS, f"{side}_child", f"{side}_low", f"{side}_high", side
            )
            pairs = pairs.join(side_boxes, [*_GROUP_KEYS, side])
        pairs = (
            pairs.filter(is_near)
            .filter("a_child <= b_child")
            .selectExpr(*_GROUP_KEYS, "a_child AS a", "b_child AS b")
        )
    return pairs


class _GridSequence:
    """In-memory similarity join over the grid-ordered vectors of one or two blocks."""

    def __init__(
        self, vectors: np.ndarray, axes: np.ndarray, min_cosine: float, epsilon: float
    ):
        self._min_cosine = min_cosine
        self._epsilon = epsilon
        self._vectors = _rescale_vectors(vectors)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._points = self._vectors @ axes[: vectors.shape[1]] / self._norms[:, None]
        self._boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}
        # The dot product of `_as_left[i]` and `_as_right[j]` is the squared distance between points i and j.
        squared_norms = np.square(self._points).sum(axis=1)
        ones = np.ones(len(vectors))
        self._as_left = np.column_stack(
            [-2 * self._points, squared_norms, ones]
        ).astype(np.float32)
        self._as_right = np.column_stack([self._points, ones, squared_norms]).astype(
            np.float32
        )

    def _box(self, interval: range) -> tuple[np.ndarray, np.ndarray]:
        if interval not in self._boxes:
            points = self._points[interval.start : interval.stop]
            self._boxes[interval] = points.min(axis=0), points.max(axis=0)
        return self._boxes[interval]

    def _gap(self, a: range, b: range) -> float:
        (a_low, a_high), (b_low, b_high) = self._box(a), self._box(b)
        return np.linalg.norm(np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0))

    def _compare(self, a: range, b: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches between two leaf intervals, filtering by projected distance before computing exact cosines."""
        squared_distances = (
            self._as_left[a.start : a.stop] @ self._as_right[b.start : b.stop].T
        )
        is_near = (
            squared_distances
            <= self._epsilon**2 + _FLOAT32_TOLERANCE * self._as_left.shape[1]
        )
        rows = np.flatnonzero(is_near.any(axis=1))
        rows, columns = a.start + rows, b.start + np.flatnonzero(
            is_near[rows].any(axis=0)
        )
        cosines = (
            self._vectors[rows]
            @ self._vectors[columns].T
            / np.outer(self._norms[rows], self._norms[columns])
        )
        left, right = np.nonzero(
            (cosines >= self._min_cosine) & (rows[:, None] < columns)
        )
        if len(left):
            yield rows[left], columns[right]

    def links(self, a: range, b: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each matching index pair between two intervals once, in batches. `b` must equal or follow `a`."""
        if b.stop <= a.start + 1 or self._gap(a, b) > self._epsilon:
            return
        if len(a) > max(_LEAF_ROWS, len(b)):
            for half in (a[: len(a) // 2], a[len(a) // 2 :]):
                yield from self.links(half, b)
        elif len(b) > _LEAF_ROWS:
            for half in (b[: len(b) // 2], b[len(b) // 2 :]):
                yield from self.links(a, half)
        else:
            yield from self._compare(a, b)


def _join_blocks(
    ordered: DataFrame,
    pairs: DataFrame,
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> DataFrame:
    """Return each matched `node` per block pair, with its local component `root` and count of matching `rows`."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        sequence = _GridSequence(
            lists_to_matrix(tile["embedding"], len(tile["embedding"][0])),
            axes,
            min_cosine,
            epsilon,
        )
        a = range(np.searchsorted(blocks, blocks[0], "right"))
        b = range(np.searchsorted(blocks, blocks[-1]), len(tile))
        union_find = UnionFind(len(tile))
        match_counts = np.zeros(len(tile), np.int64)
        for left, right in sequence.links(a, b):
            union_find.link(left, right)
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
        result = pa.table(
            {
                "node": nodes,
                "root": nodes[union_find.roots(np.arange(len(tile)))],
                "rows": match_counts,
            }
        )
        return result.filter(match_counts > 0)

    pair_blocks = pairs.selectExpr("*", "explode(array_distinct(array(a, b))) AS block")
    tile_rows = ordered.select(
        *_GROUP_KEYS, "block", "node", "copies", "embedding"
    ).join(pair_blocks, [*_GROUP_KEYS, "block"])
    tile_key = [*_GROUP_KEYS, "a", "b"]
    tiles = tile_rows.repartition(
        get_shuffle_partitions(ordered.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(join_tile, "node long, root long, rows long")


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    grid_axes: int = 12,
    block_rows: int = 4096,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`, `label`).

    Two rows match if they share a label and dimension and their double-precision cosine similarity is
    at least `min_cosine`. `n_links` counts a row's direct matches, `component_id` is the smallest id in
    its connected component, and `kept` is true if that is the row's own id. Identical vectors are
    deduplicated before the join and weighted by their count.

    A row matches nothing if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows match each other and each produce an output row. A row
    with a null id belongs to its component, but `component_id` is null only if all of its ids are.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    epsilon = math.sqrt(2 - 2 * min_cosine + _FLOAT64_TOLERANCE)
    all_finite_sql = "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('infinity'))"
    is_valid = F.expr(
        f"label IS NOT NULL AND {all_finite_sql} AND exists(embedding, value -> value != 0)"
    )
    key = F.when(is_valid, hash128("label", "embedding")).alias("key")
    keyed_rows = embeddings.select("vec_id", "label", "embedding", key, salt("vec_id"))

    distinct_vectors = materialize(
        keyed_rows.filter("key IS NOT NULL")
        .groupBy("key", "label", "embedding", F.size("embedding").alias("width"))
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            salt_bitmap(),
        )
    )
    axes = _compute_principal_axes(distinct_vectors, grid_axes)
    ordered = _sort_by_grid_cell(distinct_vectors, axes, epsilon, block_rows)
    pairs = materialize(
        _find_candidate_block_pairs(
            ordered.withColumn("point", _project_embedding(axes)),
            axes.shape[1],
            epsilon,
        )
    )
    matches = materialize(_join_blocks(ordered, pairs, axes, min_cosine, epsilon))

    edges = matches.filter("node != root").selectExpr(
        "node AS source", "root AS target"
    )
    nodes = with_component_ids(
        ordered.select("node", "key", "copies", "first_id", "salts"), edges
    )
    node_stats = nodes.join(
        matches.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
    )
    # Replace null join keys with synthetic keys that match nothing, to avoid skewing them into one task.
    rekeyed_rows = keyed_rows.select(
        "vec_id",
        F.coalesce("key", hash128(F.lit("unusable"), "vec_id")).alias("key"),
        "salt",
    )
    return rekeyed_rows.join(
        explode_salts(node_stats), ["key", "salt"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(rows, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
