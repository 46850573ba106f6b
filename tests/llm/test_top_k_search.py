import math
import random
from collections import Counter

import pytest

from spoorwatch.llm.top_k_search import build_index, search

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, k):
    quantized = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e7 for x in vector)
    ]
    for query_id, query in {row for row in quantized if row[0] % 5 == 0}:
        candidates = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in quantized if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "component, k",
    [
        (lambda rng: rng.gauss(0, 0.2), 5),
        (lambda rng: rng.choice([0.0, 0.0, -0.001, 0.004]), 5),
        (lambda rng: rng.uniform(-3e6, 3e6), 3),
        (lambda rng: rng.random(), 1000),
    ],
    ids=["usual", "many_ties", "scores_near_64_bits", "fewer_rows_than_k"],
)
def test_search_matches_brute_force(spark, component, k):
    rng = random.Random(k)
    rows = [
        (n, [component(rng) for _ in range(9)])
        for n in rng.sample(range(-200, 900), 300)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 9,
        [1.0],
        [0.5] * 12,
        [None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    rows += [(1000 + 5 * n, vector) for n, vector in enumerate(edge_cases)]
    rows += rows[:30] + [(None, [1.0]), (1015, [-1.0, 2.0])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS vector"
    )
    index = build_index(vectors, block_rows=130)
    actual = search(index, vectors.where("vec_id % 5 = 0"), k, block_queries=40)
    assert Counter(map(tuple, actual.collect())) == Counter(brute_force(rows, k))


def test_blocks_are_replicated_by_multi_stage_shuffle_without_broadcast(spark, capsys):
    rng = random.Random(0)
    rows = [(n, [rng.gauss(0, 0.2) for _ in range(4)]) for n in range(200)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    index = build_index(vectors, block_rows=15)
    actual = search(
        index, vectors.where("vec_id % 5 = 0"), 5, block_queries=4, fan_out=3
    )
    assert Counter(map(tuple, actual.collect())) == Counter(brute_force(rows, 5))
    actual.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "only_the_query"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert search(build_index(vectors), vectors).collect() == []
