"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT).

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into ``n_lists`` groups. Each ranks the candidates by a partial score, and the
total score is the sum of the partial scores. A list is read in cells (clusters of similar
candidates), and each cell has an upper bound that can be computed without scanning it.

1. Collect the top entries of all local lists. Their k-th best score is a safe cutoff. Partial
   scores can be negative, so a partial sum is not a lower bound and entries are scored in full.
2. Broadcast the cutoff. A candidate that reaches it must reach ``cutoff / n_lists`` in some list,
   so the entries meeting that uniform threshold are sufficient, and cells below it are pruned.
3. Look up an entry's remaining partial scores as long as it can still reach the cutoff.

Queries are broadcast in batches of bounded size, and candidates are scored within their partitions.
Phase 1 shuffles at most k rows per query and task, and phase 3 only the few that reach the cutoff.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.linalg import norm
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anaquel.llm.tasks import Columns, map_batches, share
from anaquel.operators.rows import union_by_name
from anaquel.scratch import pin_measured, pin_table

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

_COMPONENTS_PER_BROADCAST = 4 << 20
_QUERIES_PER_BATCH = 512
_CANDIDATES_PER_CELL = 64

# Rounding tolerance for the floating-point bounds, as a fraction of the largest possible score.
_TOLERANCE = 1e-9


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    queries_per_block: int = 65_536,
    candidates_per_block: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs need a vec_id and an integer array vector; other columns are ignored. A query never
    matches the candidate with its own id, and ties go to the lower vec_id. Rows with a null id,
    vector or component are dropped. Duplicate ids keep the smallest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. If either input is empty, so is the result.
    """
    if min(k, n_lists) < 1:
        raise ValueError("k and n_lists must be at least 1")
    queries, n_queries, n_dims = _deduplicate_vectors(queries)
    candidates, n_candidates, _ = _deduplicate_vectors(candidates)
    n_batches = _n_blocks(
        n_queries, min(queries_per_block, _COMPONENTS_PER_BROADCAST // n_dims + 1)
    )
    # Blocks are random samples, so the top few hits of each approximate the true k-th score.
    hits_per_block = min(k, -(-2 * k // _n_blocks(n_candidates, candidates_per_block)))

    def search_batch(batch: pa.Table) -> DataFrame:
        query_ids = batch["vec_id"].to_numpy()
        queries_bc = share(
            candidates.sparkSession,
            (query_ids, _to_matrix(batch["vector"].combine_chunks())),
        )

        def run_phase(phase: Callable[[_SearchBlock], Iterator[Columns]]) -> DataFrame:
            def search_partition(
                record_batches: Iterator[pa.RecordBatch],
            ) -> Iterator[Columns]:
                for record_batch in record_batches:
                    n_blocks = _n_blocks(len(record_batch), candidates_per_block)
                    for row_idx in np.array_split(
                        record_batch["vec_id"].to_numpy().argsort(), n_blocks
                    ):
                        yield from phase(
                            _SearchBlock(
                                *queries_bc.value, record_batch.take(row_idx), n_lists
                            )
                        )

            return _rank_hits(map_batches(candidates, search_partition, _HITS_SCHEMA))

        initial_hits = run_phase(lambda block: block.heads(hits_per_block))
        kth_hits = initial_hits.filter(F.col("rank") == k).toArrow()
        cutoffs = np.tile([[_LOWEST], [_HIGHEST]], len(query_ids))
        query_idx = query_ids.searchsorted(kth_hits["query_id"].to_numpy())
        cutoffs[:, query_idx] = (
            kth_hits["score"].to_numpy(),
            kth_hits["vec_id"].to_numpy(),
        )
        cutoffs_bc = share(candidates.sparkSession, cutoffs)
        hits = run_phase(lambda block: block.above_cutoff(*cutoffs_bc.value, k))
        hits = pin_table(hits.filter(F.col("rank") <= k))
        queries_bc.destroy()
        cutoffs_bc.destroy()
        return hits.select("query_id", "rank", "vec_id", "score")

    batch_id = F.pmod(F.hash("vec_id"), F.lit(n_batches))
    batches = (
        queries.filter(batch_id == n).toArrow().sort_by("vec_id")
        for n in range(n_batches)
    )
    return union_by_name([search_batch(batch) for batch in batches])


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return one valid row per id, the row count and the maximum vector length (at least 1)."""
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return pin_measured(
        deduplicated, "count(*)", "greatest(max(size(vector)), 1)", using=pin_table
    )


def _n_blocks(n_rows: int, block_size: int) -> int:
    return max(-(-n_rows // block_size), 1)


def _rank_hits(hits: DataFrame) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(window))


class _PartialScoreList:
    """Partial scores over a subset of dimensions, with a bounding sphere per candidate cell."""

    def __init__(
        self, queries: np.ndarray, candidates: np.ndarray, cells: list[np.ndarray]
    ):
        self._queries = queries
        self._cells = [candidates[cell] for cell in cells]
        float_cells = [cell.astype(float) for cell in self._cells]
        self._centres = np.array([cell.mean(axis=0) for cell in float_cells])
        self._radii = np.array(
            [norm(cell - cell.mean(axis=0), axis=1).max() for cell in float_cells]
        )
        self._longest = np.array([norm(cell, axis=1).max() for cell in float_cells])

    def read(self, query_idx: np.ndarray, cell: int) -> np.ndarray:
        """Compute exact partial scores between the given queries and each candidate in a cell."""
        return self._queries[query_idx] @ self._cells[cell].T

    def means(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the mean partial score per query and cell."""
        return self._queries[query_idx].astype(float) @ self._centres.T

    def bounds(self, query_idx: np.ndarray) -> np.ndarray:
        """Return an upper bound on the partial score per query and cell."""
        norms = norm(self._queries[query_idx].astype(float), axis=1, keepdims=True)
        return np.minimum(
            self.means(query_idx) + norms * self._radii, norms * self._longest
        )


class _SearchBlock:
    """Searches a block of candidates for a batch of queries. Candidates must be sorted by vec_id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: pa.RecordBatch,
        n_lists: int,
    ):
        left, right = _align_for_exact_matmul(queries, _to_matrix(candidates["vector"]))
        points = right.astype(float)
        vec_ids = candidates["vec_id"].to_numpy()
        cells = _cells(points)
        self._query_ids = query_ids
        self._ids = [vec_ids[cell] for cell in cells]
        self._dtype = left.dtype
        self._leeway = (
            _TOLERANCE * norm(left.astype(float), axis=1) * norm(points, axis=1).max()
        )
        splits = zip(
            *(np.array_split(matrix, n_lists, axis=1) for matrix in (left, right))
        )
        self._lists = [_PartialScoreList(*matrices, cells) for matrices in splits]

    def heads(self, limit: int) -> Iterator[Columns]:
        """Phase 1: yield each query's top ``limit`` hits across the best cell of every list."""
        for query_idx in self._some_queries():
            top_cells = np.array(
                [lst.means(query_idx).argmax(axis=1) for lst in self._lists]
            )
            hits = []
            for cell in np.unique(top_cells):
                active_idx = query_idx[(top_cells == cell).any(axis=0)]
                scores = sum(lst.read(active_idx, cell) for lst in self._lists)
                # Take one extra hit, because the top one is usually the query's self-match.
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : limit + 1]
                mask = np.zeros(scores.shape, bool)
                np.put_along_axis(mask, top_idx, True, axis=1)
                hits.append(self._hits(active_idx, cell, scores, mask))
            yield _select_top_hits(hits, limit)

    def above_cutoff(
        self, cutoffs: np.ndarray, cutoff_ids: np.ndarray, k: int
    ) -> Iterator[Columns]:
        """Phases 2 and 3: yield each query's top ``k`` hits that rank at or above its cutoff."""
        min_scores = np.where(cutoffs == _LOWEST, -np.inf, cutoffs - self._leeway)
        for query_idx in self._some_queries():
            bounds = np.array([lst.bounds(query_idx) for lst in self._lists])
            hits = []
            for cell, is_active in enumerate(
                bounds.sum(axis=0).T >= min_scores[query_idx]
            ):
                active_idx = query_idx[is_active]
                cell_hits = self._resolved(
                    active_idx, cell, bounds[:, is_active, cell], min_scores[active_idx]
                )
                query_ids, vec_ids, scores = cell_hits
                cutoff_idx = self._query_ids.searchsorted(query_ids)
                wins_tie = (scores == cutoffs[cutoff_idx]) & (
                    vec_ids <= cutoff_ids[cutoff_idx]
                )
                hits.append(cell_hits[:, (scores > cutoffs[cutoff_idx]) | wins_tie])
            yield _select_top_hits(hits, k)

    def _resolved(
        self, query_idx, cell: int, bounds: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return a cell's hits that reach ``min_scores``, pruning by its per-list upper bounds."""
        scores = np.zeros((len(query_idx), len(self._ids[cell])), self._dtype)
        shortlisted = np.zeros(scores.shape, bool)
        is_active = np.ones(len(query_idx), bool)
        thresholds = min_scores / len(self._lists)
        remaining_bound = bounds.sum(axis=0)
        reaches_threshold = bounds >= thresholds
        for scan_masks in (reaches_threshold, ~reaches_threshold):
            for lst, bound, scan_mask in zip(self._lists, bounds, scan_masks):
                if len(idx := np.flatnonzero(scan_mask & is_active)):
                    partial_scores = lst.read(query_idx[idx], cell)
                    shortlisted[idx] |= partial_scores >= thresholds[idx, None]
                    scores[idx] += partial_scores
                    remaining_bound[idx] -= bound[idx]
                    is_active[idx] = (
                        scores[idx].max(axis=1) + remaining_bound[idx]
                        >= min_scores[idx]
                    )
            is_active &= shortlisted.any(axis=1)
        mask = shortlisted[is_active] & (
            scores[is_active] >= min_scores[is_active, None]
        )
        return self._hits(query_idx[is_active], cell, scores[is_active], mask)

    def _some_queries(self) -> Iterator[np.ndarray]:
        query_idx = np.arange(len(self._query_ids))
        return (
            query_idx[start:][:_QUERIES_PER_BATCH]
            for start in query_idx[::_QUERIES_PER_BATCH]
        )

    def _hits(
        self, query_idx, cell: int, scores: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        row_idx, col_idx = np.nonzero(mask)
        query_ids = self._query_ids[query_idx[row_idx]]
        vec_ids = self._ids[cell][col_idx]
        return np.array([query_ids, vec_ids, _as_int64(scores[mask])])[
            :, query_ids != vec_ids
        ]


def _select_top_hits(hits: list[np.ndarray], limit: int) -> Columns:
    query_ids, vec_ids, scores = np.hstack(hits)
    order = np.lexsort([vec_ids, ~scores, query_ids])
    top_idx = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < limit
    ]
    return {
        "query_id": query_ids[top_idx],
        "vec_id": vec_ids[top_idx],
        "score": scores[top_idx],
    }


def _cells(points: np.ndarray) -> list[np.ndarray]:
    """Return each cell's row indices after two k-means steps. Any clustering gives the same hits."""
    centroids = points[::_CANDIDATES_PER_CELL]
    for _ in range(2):
        labels = (2 * points @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)
        cells = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.array([points[cell].mean(axis=0) for cell in cells])
    return cells


def _align_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate matrices to a common width and cast to the fastest dtype that keeps products exact."""
    n_dims = bound = min(matrix.shape[1] for matrix in matrices)
    for matrix in matrices:
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    dtype = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
    return [matrix[:, :n_dims].astype(dtype) for matrix in matrices]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _as_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LOWEST, _HIGHEST) if scores.dtype == object else scores
    ).astype(np.int64)
