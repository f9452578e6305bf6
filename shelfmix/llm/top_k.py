"""Exact nearest vectors by inner product with the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most queries in one block.
QUERIES = 65_536
#: Most candidates in one block, which are listed and searched together.
CANDIDATES = 65_536
#: Most vector components in one block of either.
COMPONENTS = 1 << 22
#: List entries first read at each end of a dimension; the next reads double them.
STRIDE = 32
#: Queries and candidates that are scored in one matrix product.
TILE = 512, 4_096


def _matrices(block: pa.Table, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors for each length of vector."""
    ids, vectors = block["id"].to_numpy(), block["vector"].combine_chunks()
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    found = {}
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        found[length] = ids[rows], np.floor(flat[starts[rows, None] + np.arange(length)].astype(np.float64) * scale)
    return found


def _own(query_ids: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places at which a query meets a row with its own id."""
    order = np.argsort(ids, kind="stable")
    first, last = np.searchsorted(ids[order], query_ids), np.searchsorted(ids[order], query_ids, "right")
    rows = np.flatnonzero(last > first)
    return np.repeat(rows, (last - first)[rows]), np.concatenate([order[:0], *(order[first[r]:last[r]] for r in rows)])


def _keep_best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
    """Take new scores into each query's best ones, which stay in order; rows with its own id are left out."""
    k = best.shape[1]
    scores[_own(query_ids, ids)] = -np.inf
    bar = best[:, -1]
    if scores.shape[1] > k and np.isneginf(bar).any():
        bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k])
    rows, at = np.divmod(np.flatnonzero(scores >= bar[:, None]), scores.shape[1])
    new = scores[rows, at]
    better = (new > best[rows, -1]) | ((new == best[rows, -1]) & (ids[at] < best_ids[rows, -1]) & (new > -np.inf))
    rows, at, new = rows[better], at[better], new[better]
    touched = np.unique(rows)
    rows = np.concatenate([rows, np.repeat(touched, k)])
    new, new_ids = np.concatenate([new, best[touched].ravel()]), np.concatenate([ids[at], best_ids[touched].ravel()])
    order = np.lexsort((new_ids, -new, rows))
    rows = rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = rank < k
    best[rows[kept], rank[kept]], best_ids[rows[kept], rank[kept]] = new[order[kept]], new_ids[order[kept]]


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` best scores and their ids, those with its own id left out; places without a row score minus infinity.

    Every dimension has a list of the vectors in order of their component. All
    queries read the lists together, from both ends, and score the vectors that
    they meet for the first time in one matrix product. No unread vector can
    score above the sum of the components read last, at the end that suits the
    sign of the query's own, times the query's; a query stops reading when that
    is below its ``k``-th best score.
    """
    n, size = vectors.shape
    best, best_ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    # Single precision holds every sum of products up to 2^24 exactly.
    longest = [np.sqrt((m * m).sum(axis=1).max(initial=0)) for m in (queries, vectors)]
    kind = np.float32 if longest[0] * longest[1] < 2**24 else np.float64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    lists = np.argsort(np.ascontiguousarray(vectors.T), axis=1)
    reading, unread, depth, stride = np.arange(len(queries)), np.ones(n, bool), 0, STRIDE
    while unread.any() and len(reading):
        if size:
            dims, asked = np.arange(size), queries[reading].astype(np.float64)
            high, low = vectors[lists[:, n - 1 - depth], dims], vectors[lists[:, depth], dims]
            reading = reading[np.maximum(asked, 0) @ high + np.minimum(asked, 0) @ low >= best[reading, -1]]
            met = np.zeros(n, bool)
            met[lists[:, depth:depth + stride]] = met[lists[:, max(0, n - depth - stride):n - depth]] = True
            new = np.flatnonzero(met & unread)
        else:
            new = np.arange(n)
        unread[new] = False
        for c in range(0, len(new), TILE[1]):
            at = new[c:c + TILE[1]]
            scored = np.ascontiguousarray(vectors[at].T)
            for q in range(0, len(reading), TILE[0]):
                rows = reading[q:q + TILE[0]]
                found, found_ids = best[rows], best_ids[rows]
                _keep_best(queries[rows] @ scored, query_ids[rows], ids[at], found, found_ids)
                best[rows], best_ids[rows] = found, found_ids
        depth, stride = depth + stride, 2 * stride
    return best, best_ids


def _search(queries: pa.Table, candidates: pa.Table, k: int, scale: float) -> pa.Table:
    """The ``k`` best rows of one block of candidates for each query of one block."""
    among, found = _matrices(candidates, scale), []
    for length, (query_ids, asked) in _matrices(queries, scale).items():
        if length in among:
            ids, vectors = among[length]
            best, best_ids = nearest(asked, query_ids, vectors, ids, k)
            rows, ranks = np.nonzero(best > -np.inf)
            found.append((query_ids[rows], best_ids[rows, ranks], best[rows, ranks].astype(np.int64)))
    columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    ``vectors`` has vec_id and embedding; components are scaled and rounded
    down to integers, so scores are exact. Queries and candidates are dealt
    into blocks, and every pair of blocks is searched apart: the plan and a
    task's memory stay the same however many there are of either. A pair
    leaves ``k`` results a query.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query with fewer than ``k`` other rows gets all of them. Rows
    without an id, without a vector, or whose vector has a null or non-finite
    component take no part, and vectors are compared only with those of the
    same length. Repeated ids count as separate rows, but never as partners of
    a query with that id. An empty table gives no rows; other columns are not
    read.
    """
    vector = F.col("embedding")
    vector = vector if dict(vectors.dtypes)["embedding"] == "array<float>" else vector.cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    listed = vectors.where(sound & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    n, asked, longest = listed.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    most = max(1, COMPONENTS // max(1, longest or 0))
    n_candidates, n_queries = max(1, -(-n // min(CANDIDATES, most))), max(1, -(-asked // min(QUERIES, most)))
    # Rows are dealt out by their place, so that repeated ones don't meet in one block.
    candidates = listed.select("id", "vector", F.pmod(F.monotonically_increasing_id(), F.lit(n_candidates)).alias("block"), _all(n_queries).alias("query_block"))
    queries = listed.where("is_query").select("id", "vector").dropDuplicates().select("id", "vector", _all(n_candidates).alias("block"), F.pmod(F.xxhash64("id"), F.lit(n_queries)).alias("query_block"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search(queries, candidates, k, scale)

    pair = ["block", "query_block"]
    found = queries.groupBy(*pair).cogroup(candidates.groupBy(*pair)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _all(n: int) -> Column:
    """Every block's number."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
