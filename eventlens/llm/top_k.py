"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

An inner product is a sum of partial scores, one per slice of the dimensions, and each slice
defines a ranked list of rows (Cao and Wang, "Efficient top-k query calculation in distributed
networks", 2004):

1. Each shard returns the top rows of its lists and an upper bound (``ceiling``) on all other
   scores. The k-th best returned score is a lower bound (``cutoff``) on the true k-th score.
2. The cutoff is sent to shards whose upper bound is at least the cutoff. A qualifying row must
   score at least ``cutoff / slices`` in some list, so only those entries are collected. They give
   per-row upper bounds that prune more candidates.
3. Exact scores are computed for the remaining candidates.

A tile holds one query block and one row shard with all their slices, so the last two phases need no
shuffle between them. It emits at most k rows per query, even with ties. The cutoff grows with the
table size while a shard's upper bound does not, so fewer shards need a second pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.plans.hints import broadcast_if_small
from eventlens.plans.lineage import stored, materialize_with_metrics
from eventlens.plans.settings import get_shuffle_partitions

# Below this squared norm, no inner product or bound can overflow 64 bits.
MAX_SQUARED_NORM = 2.0**62
MAX_EXACT_DOUBLE_INT = 2**53
QUERIES_PER_MATMUL = 64
TILES_PER_TASK = 64
# A list's head is the top 1/N of its rows. A larger head costs more but tightens the upper bound.
HEAD_SIZE_DIVISOR = 50
TILE_KEYS = ["block", "shard"]
TILE_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "shard": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.int64()),
        "ceiling": pa.int64(),
    }
)


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is non-finite or overflows."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    slices: int = 2,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches the row with its
    own id, and ties go to the smaller id. If fewer than ``k`` rows exist, all are returned. Shorter
    vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Rows with a
    null id, a null vector or component, or a norm of 2^31 or more are dropped.

    Each tile covers about ``block_size`` queries and ``block_size`` rows.
    """
    if min(k, slices, block_size) < 1:
        raise ValueError("k, slices and block_size must be positive")
    queries, query_metrics = materialize_with_metrics(
        _clean_vectors(queries), "search_queries", count=F.count("*")
    )
    rows, row_metrics = materialize_with_metrics(
        _clean_vectors(rows), "search_rows", count=F.count("*")
    )
    blocks = query_metrics["count"] // block_size + 1
    shards = row_metrics["count"] // block_size + 1
    partitions = max(
        get_shuffle_partitions(rows.sparkSession), blocks * shards // TILES_PER_TASK
    )
    queries = _assign_hash_partition(queries, "block", blocks)
    rows = _assign_hash_partition(rows, "shard", shards)

    def search(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, k, slices)

        left, right = (
            side.repartition(partitions, *TILE_KEYS) for side in (probes, candidates)
        )
        tiles = left.groupBy(*TILE_KEYS).cogroup(right.groupBy(*TILE_KEYS))
        return tiles.applyInArrow(search_tile, from_arrow_schema(TILE_RESULT_SCHEMA))

    probes = _replicate_to_partitions(queries, "shard", shards).withColumn(
        "cutoff", lit(None).cast("long")
    )
    head_results = stored(
        search(probes, _replicate_to_partitions(rows, "block", blocks)), "search_heads"
    )
    cutoffs = (
        _rank_results(head_results, k)
        .where(col("rank") == k)
        .selectExpr("query_id", "score AS cutoff")
    )
    with_cutoffs = head_results.join(
        broadcast_if_small(cutoffs, query_metrics["count"]), "query_id", "left"
    )
    cutoff = col("cutoff")
    may_qualify = cutoff.isNull() | (greatest("ceiling", array_max("scores")) >= cutoff)
    with_cutoffs = stored(with_cutoffs.where(may_qualify), "search_cutoffs")

    # A query without a cutoff has fewer than k candidates, all returned by the first pass.
    needs_rescan = (
        cutoff.isNotNull() & col("ceiling").isNotNull() & (col("ceiling") >= cutoff)
    )
    probes = with_cutoffs.where(needs_rescan).selectExpr(
        "query_id AS vec_id", "shard", "cutoff"
    )
    rescan_tiles = (
        _assign_hash_partition(probes, "block", blocks).select(*TILE_KEYS).distinct()
    )
    rescan_results = search(
        probes.join(queries, "vec_id"), rows.join(rescan_tiles, "shard")
    )
    return _rank_results(
        rescan_results.unionByName(with_cutoffs.where(~needs_rescan).drop("cutoff")), k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.where(col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<bigint>")).alias("vector"))
    )


def _assign_hash_partition(
    vectors: DataFrame, partition_col: str, count: int
) -> DataFrame:
    return vectors.withColumn(
        partition_col, pmod(xxhash64("vec_id"), lit(count)).cast("int")
    )


def _replicate_to_partitions(
    vectors: DataFrame, partition_col: str, count: int
) -> DataFrame:
    return vectors.withColumn(partition_col, explode(sequence(lit(0), lit(count - 1))))


def _rank_results(results: DataFrame, k: int) -> DataFrame:
    hit = inline(arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = results.select("query_id", hit).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _select_list_heads(
    partial_scores: np.ndarray, k: int
) -> tuple[np.ndarray, int | None]:
    """Return the top rows of every list and an upper bound on the other rows' scores, if any.

    More than k rows are taken per list because one may be the query's own row.
    """
    row_count = partial_scores.shape[1]
    skip_count = row_count - max(k + 1, row_count // HEAD_SIZE_DIVISOR)
    if skip_count <= 0:
        return np.arange(row_count), None
    order = np.argpartition(partial_scores, skip_count - 1, axis=1)
    max_skipped = np.take_along_axis(
        partial_scores, order[:, skip_count - 1 : skip_count], axis=1
    )
    return np.unique(order[:, skip_count:]), int(max_skipped.sum())


def _select_candidates(partial_scores: np.ndarray, k: int, cutoff: int) -> np.ndarray:
    """Return the indices of rows that can still be in the top k."""
    threshold = -(-cutoff // len(partial_scores))
    candidates = np.flatnonzero((partial_scores >= threshold).any(axis=0))
    candidate_scores = partial_scores[:, candidates]
    meets_threshold = candidate_scores >= threshold
    upper_bounds = np.where(meets_threshold, candidate_scores, threshold - 1).sum(
        axis=0
    )
    exact_scores = np.sort(upper_bounds[meets_threshold.all(axis=0)])
    if len(exact_scores) > k:
        cutoff = max(cutoff, exact_scores[-k - 1])
    return candidates[upper_bounds >= cutoff]


def _search_tile(block: pa.Table, shard: pa.Table, k: int, slices: int) -> pa.Table:
    """Return each query's top ``k`` candidates in the tile by exact score.

    Candidates are the list heads or, if the query has a cutoff, the rows left after pruning.
    """
    results = (
        list(_iter_tile_results(block, shard, k, slices))
        if len(block) and len(shard)
        else []
    )
    return pa.Table.from_struct_array(pa.array(results, pa.struct(TILE_RESULT_SCHEMA)))


def _iter_tile_results(
    block: pa.Table, shard: pa.Table, k: int, slices: int
) -> Iterator[tuple]:
    vectors = _to_matrix(
        pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
    )
    queries = vectors[: len(block)]
    rows = vectors[len(block) :]
    query_ids = block["vec_id"].to_pylist()
    cutoffs = block["cutoff"].to_pylist()
    row_ids = shard["vec_id"].to_numpy()
    shard_id = shard["shard"][0].as_py()
    for query_id, cutoff, partial_scores in zip(
        query_ids, cutoffs, _iter_partial_scores(queries, rows, slices), strict=True
    ):
        if cutoff is None:
            candidates, upper_bound = _select_list_heads(partial_scores, k)
        else:
            candidates = _select_candidates(partial_scores, k, cutoff)
            upper_bound = None
        candidates = candidates[row_ids[candidates] != query_id]
        candidate_ids = row_ids[candidates]
        scores = partial_scores[:, candidates].sum(axis=0)
        top_indices = np.lexsort((candidate_ids, -scores))[:k]
        yield query_id, shard_id, candidate_ids[top_indices], scores[
            top_indices
        ], upper_bound


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _iter_partial_scores(
    queries: np.ndarray, rows: np.ndarray, slices: int
) -> Iterator[np.ndarray]:
    """Yield a (slices, rows) matrix of partial scores for each query."""
    score_bound = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(rows).max(initial=0))
        * rows.shape[1]
    )
    # Floating-point matmul is much faster than integer matmul, and exact below this limit.
    dtype = np.float64 if score_bound < MAX_EXACT_DOUBLE_INT else np.int64
    row_slices = np.array_split(rows.T.astype(dtype), slices)
    for start in range(0, len(queries), QUERIES_PER_MATMUL):
        query_batch = queries[start : start + QUERIES_PER_MATMUL].astype(dtype)
        products = list(
            map(np.matmul, np.array_split(query_batch, slices, axis=1), row_slices)
        )
        yield from np.stack(products, axis=1, dtype=np.int64, casting="unsafe")
