"""Tests for threshold-based top-k vector search against brute-force pairwise scoring."""

import math
import random

import pytest

from eventlens.llm import queries, sql
from eventlens.llm.top_k import quantise, top_k
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    hits = []
    for query_id in (vec_id for vec_id in sorted(vectors) if vec_id % 5 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector, strict=False))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_hits = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return hits


def test_nearest_vectors_match_duckdb_on_sample_embeddings(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.nearest_vectors(spark, str(data_dir))
    assert_same_rows(result_df, run_duckdb_query(data_dir, sql.NEAREST_VECTORS))


@pytest.mark.parametrize(
    ("k", "slices", "block_size"), [(7, 2, 40), (3, 5, 8192), (999, 3, 150)]
)
def test_handles_ties_negative_scores_and_edge_case_vectors(
    spark, k, slices, block_size
):
    rng = random.Random(11)
    vectors = [[rng.randint(0, 3) for _ in range(9)] for _ in range(200)] + [
        [2] * 9
    ] * 100
    rng.shuffle(vectors)
    vectors = dict(enumerate(vectors, -20))
    vectors |= {300: [-1] * 9, 305: [0] * 9, 310: [], 315: [5, 1], 320: [1] * 12}
    vectors |= {325: [2**30 + 1, 3], 326: [2**30 + 1, 2], 327: [2**30 + 1, 4]}
    invalid_rows = [(400, None), (405, [1, None]), (410, [2**40]), (None, [9] * 9)]
    rows = [*vectors.items(), (0, vectors[0]), *invalid_rows]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, slices, block_size
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(vectors, k)


def test_cutoff_pass_finds_match_not_top_ranked_in_any_dimension(spark):
    skewed_vectors = [[100 + n, -90] for n in range(150)] + [
        [-90, 100 + n] for n in range(150)
    ]
    vectors = {0: [1, 1], 1: [99, 99]} | {
        5 * i + 2: vector for i, vector in enumerate(skewed_vectors)
    }
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=3, block_size=50
    )
    expected = brute_force_top_k(vectors, 3)
    assert expected[0] == (0, 1, 1, 198)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_merges_results_from_shards_searched_in_one_or_two_passes(spark):
    rng = random.Random(12)
    vectors = {
        vec_id: [round(rng.gauss(0, 30)) for _ in range(4)] for vec_id in range(1500)
    }
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, vector array<long>"
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=5, block_size=150
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(vectors, 5)


def test_quantise_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    embedding = [0.5, -0.001, math.nan, math.inf, -math.inf, 1e30, None]
    embeddings_df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    assert embeddings_df.select(quantise("embedding", 64)).first()[0] == [
        32,
        -1,
        *[None] * 5,
    ]
