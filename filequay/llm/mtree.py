"""Exact top-k inner product search using best-first traversal of M-trees.

Vectors are hash-partitioned into trees of bounded size. Within a tree, an extra coordinate maps
all vectors onto a sphere, where maximizing the inner product minimizes the Euclidean distance.
Each page entry stores its distance to the page's routing vector and its subtree's covering radius.
By the triangle inequality, these prune entries before their distance to the query is computed.

Bounds are conservative floating-point values; scoring and tie-breaking use exact integers.
"""

import heapq
import math
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, transform

from filequay.llm.texts import column
from filequay.session import materialize

VECTORS_PER_TREE = 2**14
VECTORS_PER_LEAF = 256

# A task searches one tree for one block of queries. Equal sizes minimize the shuffle volume.
QUERIES_PER_BLOCK = VECTORS_PER_TREE

# Smaller query blocks do not justify replicating a tree, even if a core is idle.
MIN_BLOCK_SIZE = 64

# Number of times an internal page bisects its vectors, giving up to sixteen children.
SPLIT_ROUNDS = 4

# Bounds are widened by this fraction of the vector norms, far more than any rounding error.
PRUNING_TOLERANCE = 1e-6

NO_CHILD = -1

_ENTRY_SCHEMA = (
    "tree bigint, id bigint, vector array<bigint>, page bigint, child bigint, "
    "radius double, parent_distance double"
)


@dataclass(frozen=True)
class MTreeIndex:
    """A materialized M-tree forest with one row per page entry. Page 0 of each tree is its root."""

    entries: DataFrame
    trees: int


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Return ``(id, vector)`` rows with each component x quantized to ``floor(scale * x)``.

    Drops rows with a null id, null vectors, vectors with a null or non-finite component, and
    vectors whose squared norm overflows a bigint. Other columns are ignored.
    """
    scaled = transform(column(vector_column), lambda x: x.cast("double") * scale)
    scaled_df = vectors.select(
        column(id_column).cast("bigint").alias("id"), scaled.alias("scaled")
    )
    is_valid = (
        "id IS NOT NULL AND aggregate(scaled, 0D, (sum, x) -> sum + x * x) < 9.2e18"
    )
    return scaled_df.filter(is_valid).selectExpr(
        "id", "transform(scaled, x -> floor(x)) AS vector"
    )


def build_index(
    vectors: DataFrame,
    tree_vectors: int = VECTORS_PER_TREE,
    leaf_vectors: int = VECTORS_PER_LEAF,
) -> MTreeIndex:
    """Index the output of :func:`quantize`, partitioned by id so duplicate vectors don't skew."""
    trees = vectors.count() // tree_vectors + 1
    bucketed = vectors.selectExpr(
        f"pmod(xxhash64(id), {trees}) AS tree", "id", "vector"
    )
    entries = bucketed.groupBy("tree").applyInArrow(
        lambda group: _bulk_load(group, leaf_vectors), _ENTRY_SCHEMA
    )
    return MTreeIndex(materialize(entries, "mtree"), trees)


def count_blocks(
    queries: int, trees: int, cores: int, block_queries: int = QUERIES_PER_BLOCK
) -> int:
    """Return the fewest query blocks that keep all cores busy, as each replicates the index."""
    blocks_for_parallelism = min(
        math.ceil(2 * cores / trees), queries // MIN_BLOCK_SIZE
    )
    return max(math.ceil(queries / block_queries), blocks_for_parallelism, 1)


def search(
    index: MTreeIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``id`` and ``score``.

    Queries come from :func:`quantize` and are deduplicated. Indexed rows with the query's id are
    excluded, duplicate rows are separate candidates, and ties go to the smaller id. Shorter
    vectors are zero-padded. The result is empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries.select("id", "vector").distinct(), "queries")
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = count_blocks(queries.count(), index.trees, cores, block_queries)
    replicated_queries = queries.selectExpr(
        f"explode(sequence(0L, {index.trees - 1})) AS tree",
        f"pmod(xxhash64(id, vector), {n_blocks}) AS block",
        "xxhash64(vector) AS query_hash",
        "*",
    )
    replicated_entries = index.entries.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )

    def search_tree(block: pa.Table, entries: pa.Table) -> pa.Table:
        results = [np.empty((4, 0), np.int64)]
        if block.num_rows and entries.num_rows:
            tree = MTree(entries)
            query_keys = zip(block["id"].to_pylist(), block["query_hash"].to_pylist())
            for key, query in zip(query_keys, _to_matrix(block["vector"], tree.width)):
                results.append(
                    np.stack(np.broadcast_arrays(*key, *tree.best(query, key[0], k)))
                )
        return pa.table(
            list(np.hstack(results)), names=["query_id", "query_hash", "id", "score"]
        )

    # This stage is CPU-heavy on little data, so set the partition count instead of relying on AQE.
    n_partitions = min(index.trees * n_blocks, 64 * cores)
    left, right = (
        df.repartition(n_partitions, "tree", "block").groupBy("tree", "block")
        for df in (replicated_queries, replicated_entries)
    )
    schema = "query_id bigint, query_hash bigint, id bigint, score bigint"
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "id"
    )
    return (
        left.cogroup(right)
        .applyInArrow(search_tree, schema)
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


class MTree:
    """A single in-memory M-tree. ``computed`` counts the inner products evaluated so far."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("page")
        self.ids, self.children, self.radii, self.parent_distances, pages = (
            entries[name].to_numpy()
            for name in ("id", "child", "radius", "parent_distance", "page")
        )
        self.vectors = _to_matrix(entries["vector"])
        self.width = self.vectors.shape[1]
        self.page_starts = np.searchsorted(pages, np.arange(pages[-1] + 2)).tolist()
        self.sphere = float(np.square(self.vectors, dtype=float).sum(axis=1).max())
        self.computed = 0

    def best(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, visiting pages in order of distance lower bound."""
        squared_norm_sum = self.sphere + float(np.square(query, dtype=float).sum())
        tolerance = PRUNING_TOLERANCE * math.sqrt(squared_norm_sum)
        ids = scores = np.empty(0, np.int64)
        search_radius = math.inf
        heap = [(0.0, 0.0, 0)]
        while heap and heap[0][0] <= search_radius:
            _, parent_distance, page = heapq.heappop(heap)
            start, end = self.page_starts[page : page + 2]
            bounds = (
                np.abs(parent_distance - self.parent_distances[start:end])
                - self.radii[start:end]
            )
            candidates = start + np.flatnonzero(bounds <= search_radius)
            products = self.vectors.take(candidates, axis=0) @ query
            self.computed += len(candidates)
            if self.children[start] != NO_CHILD:
                distances = np.sqrt(np.maximum(squared_norm_sum - 2.0 * products, 0))
                bounds = np.maximum(distances - self.radii[candidates], 0)
                for child in zip(
                    bounds.tolist(),
                    distances.tolist(),
                    self.children[candidates].tolist(),
                ):
                    heapq.heappush(heap, child)
            elif len(candidates) and (len(ids) < k or products.max() >= scores[-1]):
                not_self = self.ids[candidates] != own_id
                ids = np.concatenate([ids, self.ids[candidates[not_self]]])
                scores = np.concatenate([scores, products[not_self]])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    search_radius = (
                        math.sqrt(max(squared_norm_sum - 2.0 * scores[-1], 0))
                        + tolerance
                    )
        return ids, scores


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _bulk_load(table: pa.Table, leaf_vectors: int) -> pa.Table:
    """Build one tree top-down. A subtree's routing vector is the one closest to its centroid."""
    table = table.sort_by("id")
    matrix = _to_matrix(table["vector"]).astype(float)
    squared_norms = np.square(matrix).sum(axis=1)
    points = np.column_stack([matrix, np.sqrt(squared_norms.max() - squared_norms)])

    def compute_distances(
        rows: np.ndarray | list[int], centre: np.ndarray
    ) -> np.ndarray:
        return np.linalg.norm(points[rows] - centre, axis=1)

    entries, last_page = [], 0
    queue = deque([(0, np.arange(len(points)), None)])
    while queue:
        page, rows, parent = queue.popleft()
        if len(rows) <= leaf_vectors:
            page_entries = [(row, NO_CHILD, 0.0) for row in rows]
        else:
            page_entries = []
            for part in _split(points, rows, leaf_vectors, SPLIT_ROUNDS):
                routing_row = part[
                    compute_distances(part, points[part].mean(axis=0)).argmin()
                ]
                last_page += 1
                page_entries.append(
                    (
                        routing_row,
                        last_page,
                        compute_distances(part, points[routing_row]).max(),
                    )
                )
                queue.append((last_page, part, routing_row))
        entry_rows = [row for row, _, _ in page_entries]
        parent_distances = (
            np.zeros(len(page_entries))
            if parent is None
            else compute_distances(entry_rows, points[parent])
        )
        entries += [
            (page, *entry, distance)
            for entry, distance in zip(page_entries, parent_distances)
        ]

    pages, rows, children, radii, parent_distances = map(np.array, zip(*entries))
    names = [*table.column_names, "page", "child", "radius", "parent_distance"]
    return pa.table(
        [*table.take(rows).columns, pages, children, radii, parent_distances],
        names=names,
    )


def _split(
    points: np.ndarray, rows: np.ndarray, leaf_size: int, max_depth: int
) -> list[np.ndarray]:
    """Recursively bisect at the median along the axis between two distant pivots.

    Splitting by sort position also separates identical points.
    """
    if not max_depth or len(rows) <= leaf_size:
        return [rows]
    subset = points[rows]
    pivot_a = subset[(subset @ subset[0]).argmin()]
    pivot_b = subset[(subset @ pivot_a).argmin()]
    halves = np.array_split(
        rows[np.argsort(subset @ (pivot_a - pivot_b), kind="stable")], 2
    )
    return [
        part
        for half in halves
        for part in _split(points, half, leaf_size, max_depth - 1)
    ]
