"""Exact top-k inner product search over quantised vectors with a pivot index (Jagadish et al., "iDistance", 2005).

Each vector is assigned to the cell of its nearest pivot and keyed by its distance from that pivot. Since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, and by the triangle inequality |q - x| is at least the difference of the two keys,
each annulus around a pivot has an upper bound on its scores. A query first searches its home cell, that of its
nearest pivot. The k-th score found there is the threshold for pruning the other cells. Within each cell, the search
expands from the query's own key until the upper bound falls below the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from latelane.functions.columns import named_columns
from latelane.llm.shipping import broadcast
from latelane.llm.vectors import (
    ROUNDING_TOLERANCE,
    TopK,
    to_matrix,
    rank_top_k,
    squared_norms,
    select_valid_vectors,
)
from latelane.operators.frames import union_all
from latelane.session import scratch, staged

# Fitting samples SAMPLE_PER_PIVOT vectors per pivot, so at most 65,536 vectors are collected to the driver.
MOST_PIVOTS = 2048
SAMPLE_PER_PIVOT = 32
FITTING_ROUNDS = 5
ANNULUS_ROWS = 256
_ROWS_PER_BATCH = 1024
_NO_SCORE = -np.iinfo(np.int64).max
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    return np.concatenate(
        [
            np.argmin(squared_norms(pivots) - 2 * batch @ pivots.T, axis=1)
            for batch in batches
        ]
    )


def _fit_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Run a few k-means iterations, rounding pivots to integers so that all machines agree on the nearest one."""
    pivots = sample[:pivot_count]
    for _ in range(FITTING_ROUNDS):
        cell_ids = _nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, cell_ids, sample)
        cell_sizes = np.bincount(cell_ids, minlength=len(pivots))
        pivots = np.round(sums[cell_sizes > 0] / cell_sizes[cell_sizes > 0, None])
    return pivots


def _can_reach_score(
    min_score: np.ndarray,
    query_sq_norms: np.ndarray,
    max_sq_norm: np.ndarray,
    min_distance: np.ndarray,
) -> np.ndarray:
    """Check whether a vector can reach `min_score`, given bounds on its squared norm and its distance from the query."""
    return (query_sq_norms + max_sq_norm) * (1 + ROUNDING_TOLERANCE) - np.maximum(
        min_distance, 0
    ) ** 2 * (1 - ROUNDING_TOLERANCE) >= 2.0 * min_score


@dataclass
class Segment:
    """Vectors from one cell, sorted by pivot distance (`keys`). `compared` counts the query-vector pairs not pruned."""

    pivot: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    compared: int = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopK:
        """Return each query's top `k` matches that reach its minimum score, with negated scores as costs."""
        top_k = TopK(len(queries), k, np.int64(-_NO_SCORE))
        query_keys = np.sqrt(squared_norms(queries - self.pivot))
        query_sq_norms = squared_norms(queries)
        max_sq_norm = squared_norms(self.vectors).max()
        # float64 multiplication is much faster, and is exact as long as every partial sum stays below 2^53.
        dtype = (
            np.float64 if query_sq_norms.max() * max_sq_norm < 2.0**104 else np.int64
        )
        query_matrix = queries.astype(dtype)
        vector_matrix = self.vectors.astype(dtype)

        def search_annulus(annulus: int, active: np.ndarray) -> np.ndarray:
            """Search an annulus and return the indices of the queries not pruned by its score bound."""
            members = slice(annulus * ANNULUS_ROWS, (annulus + 1) * ANNULUS_ROWS)
            inner, outer = self.keys[members][[0, -1]]
            min_distances = (
                np.maximum(inner - query_keys[active], query_keys[active] - outer)
                - ROUNDING_TOLERANCE * outer
            )
            thresholds = np.maximum(min_scores[active], -top_k.worst[active])
            is_reachable = _can_reach_score(
                thresholds, query_sq_norms[active], max_sq_norm, min_distances
            )
            active = active[is_reachable]
            thresholds = thresholds[is_reachable]
            scores = (query_matrix[active] @ vector_matrix[members].T).astype(np.int64)
            self.compared += scores.size
            rows, columns = np.nonzero(
                (scores >= thresholds[:, None])
                & (query_ids[active, None] != self.ids[members])
            )
            top_k.offer(
                active[rows], self.ids[members][columns], -scores[rows, columns]
            )
            return active

        annulus_count = math.ceil(len(self.ids) / ANNULUS_ROWS)
        query_annuli = np.minimum(
            np.searchsorted(self.keys, query_keys) // ANNULUS_ROWS, annulus_count - 1
        )
        for sweep, start_annuli in (range(annulus_count), query_annuli), (
            reversed(range(annulus_count)),
            query_annuli - 1,
        ):
            active = query_annuli[:0]
            for annulus in sweep:
                active = search_annulus(
                    annulus, np.append(active, np.flatnonzero(start_annuli == annulus))
                )
        return top_k


def _lookup_by_pivot(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(map(str, values.tolist()))})[pivot]")


@dataclass(frozen=True)
class PivotIndex:
    """Keyed vectors of equal length, with the row count, radius and maximum squared norm of each pivot's cell."""

    keyed: DataFrame
    pivots: np.ndarray
    rows: np.ndarray
    radii: np.ndarray
    most_squares: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, pivot_count: int) -> PivotIndex:
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(SAMPLE_PER_PIVOT * pivot_count)
            .toArrow()
        )
        pivots = _fit_pivots(to_matrix(sample["vector"]), pivot_count)
        pivots_bc = broadcast(vectors.sparkSession, pivots)

        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["vector"])
                cell_ids = _nearest_pivots(points, pivots_bc.value)
                keys = np.sqrt(squared_norms(points - pivots_bc.value[cell_ids]))
                columns = [
                    *batch.columns,
                    cell_ids.astype(np.int32),
                    keys,
                    squared_norms(points),
                ]
                yield pa.record_batch(
                    columns, ["vec_id", "vector", "pivot", "key", "square"]
                )

        schema = (
            "vec_id long, vector array<double>, pivot int, key double, square double"
        )
        keyed = staged(vectors.mapInArrow(add_keys, schema))
        summaries = keyed.groupBy("pivot").agg(
            *named_columns(rows="count(*)", radius="max(key)", square="max(square)")
        )
        cell_stats = np.zeros((3, len(pivots)))
        for pivot, *summary in summaries.collect():
            cell_stats[:, pivot] = summary
        return cls(keyed, pivots, *cell_stats)

    def visits(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Route each query to its nearest `pivot` if `at_home`, else to all others whose cells may reach its `floor` score."""
        cells_bc = broadcast(
            queries.sparkSession, (self.pivots, self.radii, self.most_squares)
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, radii, max_sq_norms = cells_bc.value
            for batch in batches:
                for offset in range(0, len(batch), _ROWS_PER_BATCH):
                    sub_batch = batch.slice(offset, _ROWS_PER_BATCH)
                    points = to_matrix(sub_batch["vector"])
                    probe_mask = _nearest_pivots(points, pivots)[:, None] == np.arange(
                        len(pivots)
                    )
                    if not at_home:
                        query_sq_norms = squared_norms(points)[:, None]
                        sq_distances = (query_sq_norms + squared_norms(pivots)) * (
                            1 - ROUNDING_TOLERANCE
                        ) - 2 * points @ pivots.T
                        min_distances = np.sqrt(np.maximum(sq_distances, 0)) - radii * (
                            1 + ROUNDING_TOLERANCE
                        )
                        probe_mask = ~probe_mask & _can_reach_score(
                            sub_batch["floor"].to_numpy()[:, None],
                            query_sq_norms,
                            max_sq_norms,
                            min_distances,
                        )
                    pairs = np.argwhere(probe_mask).astype(np.int32)
                    for pair_offset in range(0, len(pairs), _ROWS_PER_BATCH):
                        row_indices, cell_ids = pairs[
                            pair_offset : pair_offset + _ROWS_PER_BATCH
                        ].T
                        yield sub_batch.take(row_indices).append_column(
                            "pivot", pa.array(cell_ids)
                        )

        schema = "query_id long, vector array<double>, floor long, pivot int"
        return queries.select("query_id", "vector", "floor").mapInArrow(
            route_queries, schema
        )

    def search(self, probes: DataFrame, k: int, tile_rows: int) -> DataFrame:
        """Return each probe's top matches. To limit skew, a cell's vectors are split into segments, its queries into blocks."""
        probe_counts = np.zeros(len(self.pivots))
        for pivot, count in probes.groupBy("pivot").count().collect():
            probe_counts[pivot] = count
        segment_count, block_count = (
            _lookup_by_pivot(np.ceil(count / tile_rows).astype(int))
            for count in (self.rows, probe_counts)
        )
        pivots_bc = broadcast(probes.sparkSession, self.pivots)

        def search_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(vectors) or not len(queries):
                return _MATCH_SCHEMA.empty_table()
            vectors = vectors.sort_by("key")
            query_ids = queries["query_id"].to_numpy()
            pivot = pivots_bc.value[vectors["pivot"][0].as_py()]
            segment = Segment(
                pivot,
                vectors["key"].to_numpy(),
                vectors["vec_id"].to_numpy(),
                to_matrix(vectors["vector"]),
            )
            top_k = segment.search(
                query_ids, to_matrix(queries["vector"]), queries["floor"].to_numpy(), k
            )
            query_indices, match_ids, costs = top_k.finds()
            return pa.table(
                [query_ids[query_indices], match_ids, -costs], schema=_MATCH_SCHEMA
            )

        tiled_vectors = self.keyed.filter(block_count > 0).select(
            "*",
            pmod(F.hash("vec_id"), segment_count).alias("segment"),
            explode(sequence(lit(0), block_count - 1)).alias("block"),
        )
        tiled_queries = probes.filter(segment_count > 0).select(
            "*",
            explode(sequence(lit(0), segment_count - 1)).alias("segment"),
            pmod(F.hash("query_id"), block_count).alias("block"),
        )
        tiles = tiled_vectors.groupBy("pivot", "segment", "block").cogroup(
            tiled_queries.groupBy("pivot", "segment", "block")
        )
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    return select_valid_vectors(embeddings).selectExpr(
        "vec_id",
        f"transform(vector, x -> double(floor({float(scale)}D * x))) AS vector",
    )


def _count_by_length(vectors: DataFrame) -> dict[int, int]:
    aggregations = named_columns(
        rows="count(*)", square="max(aggregate(vector, 0D, (sum, x) -> sum + x * x))"
    )
    length_stats = (
        vectors.groupBy(*named_columns(length="size(vector)"))
        .agg(*aggregations)
        .collect()
    )
    if any(row.square >= 2.0**62 for row in length_stats):
        raise ValueError("At this scale an inner product may not fit 64 bits.")
    return {row.length: row.rows for row in length_stats}


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the `k` highest inner products of each query.

    Each component x is quantised to floor(scale * x). A task compares at most about `tile_rows` vectors with as many
    queries. Self-matches are excluded by id, and ties are broken by the smaller id. Rows are skipped if `vec_id` is
    null, or if `embedding` is null or has a null or non-finite component. Rows are deduplicated by id. Only vectors
    of the same length are compared. Other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1 or tile_rows < 1:
        raise ValueError("k and tile_rows must be positive.")
    matches = [
        embeddings.sparkSession.range(0).selectExpr(
            "id AS query_id", "id AS vec_id", "id AS score"
        )
    ]
    with scratch(embeddings.sparkSession) as stage:
        vectors = stage(_quantise(embeddings, scale))
        query_vectors = stage(_quantise(queries, scale).toDF("query_id", "vector"))
        counts = _count_by_length(vectors)
        for length in counts.keys() & _count_by_length(query_vectors).keys():
            pivot_count = min(math.ceil(2 * counts[length] / tile_rows), MOST_PIVOTS)
            index = PivotIndex.build(
                vectors.filter(f"size(vector) = {length}"), pivot_count
            )
            query_subset = query_vectors.filter(f"size(vector) = {length}")
            home_probes = index.visits(
                query_subset.selectExpr("*", f"{_NO_SCORE} AS floor"), at_home=True
            )
            home_matches = stage(
                rank_top_k(index.search(home_probes, k, tile_rows), k, "score DESC")
            )
            with_kth_score = query_subset.join(
                home_matches.filter(f"rank = {k}"), "query_id", "left"
            )
            other_probes = index.visits(
                with_kth_score.selectExpr(
                    "*", f"coalesce(score, {_NO_SCORE}) AS floor"
                ),
                at_home=False,
            )
            matches += [
                home_matches.drop("rank"),
                index.search(other_probes, k, tile_rows),
            ]
        return staged(rank_top_k(union_all(matches), k, "score DESC"))
