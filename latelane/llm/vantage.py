"""Approximate Euclidean nearest neighbour search with one vantage-point tree per shard (Yianilos, 1993).

A tree is stored as a permutation of its shard's vectors. Each node is a contiguous range: the vantage point, then
the nearer half of the remaining vectors, then the farther half. Each (shard, query block) pair is processed in one
task, so nothing is broadcast and neither side has to fit on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelane.llm.batches import to_lists
from latelane.llm.vectors import (
    ROUNDING_TOLERANCE,
    TopK,
    to_matrix,
    rank_top_k,
    squared_norms,
    select_valid_vectors,
)

# Maximum leaf size. A leaf is compared with its queries in a single matrix multiplication.
LEAF_ROWS = 128
_PAIRS_PER_BATCH = 1 << 14
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that arranges the vectors as a tree, and the split radius at each vantage point."""
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    rng = np.random.default_rng(0)
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_ROWS:
            indices = rng.permutation(order[start:end])
            distances = np.sqrt(squared_norms(vectors[indices] - vectors[indices[0]]))
            distance_order = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end], radii[start] = (
                indices[distance_order],
                distances[distance_order[middle - start]],
            )
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


@dataclass
class TreeSearch:
    """Batched search of one tree for a block of queries. `compared` counts the pairs that were not pruned."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    query_ids: np.ndarray
    queries: np.ndarray
    compared: int = 0

    def _scan(self, top_k: TopK, start: int, end: int, active: np.ndarray) -> None:
        queries = self.queries[active]
        vectors = self.vectors[start:end]
        sq_lower_bounds = (squared_norms(queries)[:, None] + squared_norms(vectors)) * (
            1 - ROUNDING_TOLERANCE
        ) - 2 * queries @ vectors.T
        is_candidate = (sq_lower_bounds <= top_k.worst[active, None] ** 2) & (
            self.query_ids[active, None] != self.ids[start:end]
        )
        rows, columns = np.nonzero(is_candidate)
        self.compared += is_candidate.size
        for offset in range(0, len(rows), _PAIRS_PER_BATCH):
            row = rows[offset : offset + _PAIRS_PER_BATCH]
            column = columns[offset : offset + _PAIRS_PER_BATCH]
            top_k.offer(
                active[row],
                self.ids[start + column],
                np.sqrt(squared_norms(queries[row] - vectors[column])),
            )

    def _halves(
        self, start: int, end: int, active: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield both child ranges with each query's distance lower bound, from the triangle inequality."""
        distances = np.sqrt(squared_norms(self.queries[active] - self.vectors[start]))
        radius = self.radii[start]
        tolerance = ROUNDING_TOLERANCE * (distances + radius)
        yield start + 1, _split_index(start, end), distances - radius - tolerance
        yield _split_index(start, end), end, radius - distances - tolerance

    def run(self, k: int, factor: float) -> TopK:
        top_k = TopK(len(self.queries), k, np.float64("inf"))
        query_indices = np.arange(len(self.queries))
        # Search each query's own leaf first to get a tight initial pruning radius.
        initial_leaf = np.zeros_like(query_indices)
        stack = [(0, len(self.ids), query_indices)]
        while stack:
            start, end, active = stack.pop()
            if end - start <= LEAF_ROWS:
                initial_leaf[active] = start
                self._scan(top_k, start, end, active)
            elif len(active):
                (*inner, inner_bounds), (*outer, outer_bounds) = self._halves(
                    start, end, active
                )
                stack += [
                    (*inner, active[inner_bounds < outer_bounds]),
                    (*outer, active[inner_bounds >= outer_bounds]),
                ]
        stack = [(0, len(self.ids), query_indices, np.zeros(len(query_indices)))]
        while stack:
            start, end, active, lower_bounds = stack.pop()
            should_visit = factor * lower_bounds <= top_k.worst[active]
            active, lower_bounds = active[should_visit], lower_bounds[should_visit]
            if end - start <= LEAF_ROWS:
                self._scan(top_k, start, end, active[initial_leaf[active] != start])
            elif len(active):
                self._scan(top_k, start, start + 1, active)
                stack += [
                    (*child, active, np.maximum(lower_bounds, bounds))
                    for *child, bounds in self._halves(start, end, active)
                ]
        return top_k


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    return (
        select_valid_vectors(df)
        .filter("exists(vector, x -> x <> 0)")
        .selectExpr("*", "size(vector) AS dimensions")
    )


@dataclass(frozen=True)
class VantageIndex:
    """A sharded index: a DataFrame with one tree per row, which can be saved and reloaded, and its shard count.

    Indexed rows and queries are skipped if `vec_id` is null or if `embedding` is null, all zeros or contains a
    null or non-finite component. Rows are deduplicated by id. Only vectors of the same dimension are compared.
    Other columns are ignored, and an empty index returns no matches.
    """

    trees: DataFrame
    shards: int

    @classmethod
    def build(cls, df: DataFrame, shard_rows: int = 8192) -> VantageIndex:
        """Index every row. Sharding by a hash of the id prevents duplicate vectors from causing skew."""
        num_shards = max(1, math.ceil(df.count() / shard_rows))

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            vectors = to_matrix(shard["vector"])
            order, radii = build_tree(vectors)
            arrays = {
                "vec_ids": shard["vec_id"].to_numpy()[order],
                "vectors": vectors[order].ravel(),
                "radii": radii,
            }
            list_columns = {
                name: to_lists(values, np.array([0, len(values)]))
                for name, values in arrays.items()
            }
            return pa.table(
                {
                    "dimensions": shard["dimensions"][:1],
                    "shard": shard["shard"][:1],
                    **list_columns,
                }
            )

        sharded = _filter_searchable_vectors(df).selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
        )
        schema = "dimensions int, shard int, vec_ids array<long>, vectors array<double>, radii array<double>"
        return cls(
            sharded.groupBy("dimensions", "shard").applyInArrow(
                build_shard_tree, schema
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        factor: float = 2.0,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and exact distance `score` for the `k` nearest matches of each query.

        A subtree is pruned unless it could contain a vector `factor` times closer than the current k-th match. Each
        distance is therefore at most `factor` times the true distance at that rank, and a factor of 1 gives exact
        search. A query never matches its own id. Ties are broken by the smaller id.
        """
        if k < 1 or factor < 1:
            raise ValueError("k and factor must be 1 at least.")
        num_blocks = max(1, math.ceil(queries.count() / block_queries))

        def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
            if not len(tree) or not len(block):
                return _MATCH_SCHEMA.empty_table()
            ids, vectors, radii = (
                tree[name][0].values.to_numpy()
                for name in ("vec_ids", "vectors", "radii")
            )
            query_ids = block["vec_id"].to_numpy()
            search = TreeSearch(
                ids,
                vectors.reshape(len(ids), -1),
                radii,
                query_ids,
                to_matrix(block["vector"]),
            )
            query_indices, match_ids, distances = search.run(k, factor).finds()
            return pa.table(
                [query_ids[query_indices], match_ids, distances], schema=_MATCH_SCHEMA
            )

        group_keys = ["dimensions", "shard", "block"]
        replicated_trees = self.trees.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        replicated_queries = _filter_searchable_vectors(queries).selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block",
            f"explode(sequence(0, {self.shards - 1})) AS shard",
        )
        cogrouped = replicated_trees.groupBy(*group_keys).cogroup(
            replicated_queries.groupBy(*group_keys)
        )
        return rank_top_k(
            cogrouped.applyInArrow(
                search_tree, "query_id long, vec_id long, score double"
            ),
            k,
            "score",
        )
