"""Shared vector search utilities: input validation, per-task top-k selection, and the global top-k merge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns

# Relative tolerance that widens floating-point bounds so that rounding never prunes a true neighbour.
ROUNDING_TOLERANCE = 1e-9


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and an `embedding` whose components are all finite.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    return (
        vectors.filter(f"vec_id IS NOT NULL AND {all_finite}")
        .groupBy("vec_id")
        .agg(*named_columns(vector="min(vector)"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one vector per row."""
    values = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class TopK:
    """Tracks the `k` lowest-cost matches per query, breaking ties by smaller id. Empty slots cost `sentinel`."""

    def __init__(self, num_queries: int, k: int, sentinel: np.number):
        self._unfilled = sentinel
        self._costs = np.full((num_queries, k), sentinel)
        self._ids = np.zeros((num_queries, k), np.int64)

    @property
    def worst(self) -> np.ndarray:
        """The k-th lowest cost for each query, above which candidates can be discarded."""
        return self._costs[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, costs: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        k = self._ids.shape[1]
        query_indices = np.append(np.repeat(affected_queries, k), query_indices)
        ids = np.append(self._ids[affected_queries], ids)
        costs = np.append(self._costs[affected_queries], costs)
        order = np.lexsort((ids, costs, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self._ids[affected_queries], self._costs[affected_queries] = (
            ids[top_indices],
            costs[top_indices],
        )

    def finds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and cost of every match."""
        filled = self._costs != self._unfilled
        return np.nonzero(filled)[0], self._ids[filled], self._costs[filled]


def rank_top_k(matches: DataFrame, k: int, order_by: str) -> DataFrame:
    """Return the top `k` matches per query by `order_by` and id. Spark applies the limit per task before shuffling."""
    rank = f"row_number() OVER (PARTITION BY query_id ORDER BY {order_by}, vec_id)"
    return matches.selectExpr("query_id", f"{rank} AS rank", "vec_id", "score").filter(
        f"rank <= {k}"
    )
