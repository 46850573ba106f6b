import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spoorwatch.llm.mixing import (
    round_robin_weights,
    mix,
    build_mix_plan,
    weights_by_source,
    water_fill,
)
from spoorwatch.llm.queries import source_mix
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￮", None]
    rows = [
        (doc_id, "word " * int(rng.lognormvariate(4, 1)), None, rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += rows[:5] + [(None, "no id", None, "a"), (901, None, None, "empty")]
    return spark.createDataFrame(
        [*rows, (902, "long " * 20_000, None, "hot")], DOCUMENT_SCHEMA
    )


@pytest.mark.parametrize(
    "share, targets",
    [
        (0.04, [20, 10, 10, 0, 0]),
        # The first source is capped, and redistributing its excess pushes the second over its cap.
        (0.32, [20, 100, 200, 0, 0]),
        (5, [20, 100, 1800, 0, 0]),
    ],
)
def test_water_fill_allocates_by_weight_up_to_epoch_cap(spark, share, targets):
    rows = [(10, 2.0), (50, 1.0), (900, 1.0), (40, 0.0), (0, 1.0)]
    sources = spark.createDataFrame(rows, "source_size long, weight double")
    assert [
        row.target for row in water_fill(sources, share, 2).collect()
    ] == pytest.approx(targets)


def test_sources_meet_targets_regardless_of_partitioning(docs, split_keys_above):
    plan = build_mix_plan(docs, round_robin_weights([3, 1, 2]), share=0.5).collect()
    targets = {row.source: row.target for row in plan}
    sampled_sizes = Counter()
    for row in plan:
        epochs = row.target / max(row.source_size, 1)
        assert row.taken == row.copies * row.size
        assert abs(row.copies - epochs) < 1 or row.size == 0
        sampled_sizes[row.source] += row.taken
    weights = {"B": 3, "a": 1, "empty": 0, "hot": 3, "é": 1, "￮": 2, "😀": 3, None: 1}
    budget_per_weight = 0.5 * sum(row.size for row in plan) / sum(weights.values())
    assert targets == pytest.approx(
        {source: budget_per_weight * w for source, w in weights.items()}
    )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)

    split_keys_above(40)
    repartitioned_plan = build_mix_plan(
        docs.repartition(5), round_robin_weights([3, 1, 2]), share=0.5
    ).collect()
    assert Counter(repartitioned_plan) == Counter(plan)


def test_short_documents_fill_remaining_budget_when_long_document_does_not_fit(spark):
    # Choose an ID whose hash places the long document 60% of the way through the sampling order.
    sampling_hash = F.xxhash64(F.lit(0), "id", F.repeat(F.lit("long "), 100_000))
    long_doc_id = (
        spark.range(1000, 1200).orderBy(F.abs(sampling_hash / 2.0**64 - 0.1)).first().id
    )
    rows = [(doc_id, "word " * 100, None, "a") for doc_id in range(1000)]
    docs = spark.createDataFrame(
        [*rows, (long_doc_id, "long " * 100_000, None, "a")], DOCUMENT_SCHEMA
    )
    plan = build_mix_plan(docs, round_robin_weights([1]), share=1.5).collect()
    assert sum(row.taken for row in plan) == plan[0].target == 300_000


def test_different_seeds_sample_different_documents(docs):
    first_ids, second_ids = (
        {
            row.doc_id
            for row in mix(docs, weights_by_source({"a": 1}), 0.03, seed=seed).collect()
        }
        for seed in (1, 2)
    )
    assert first_ids - second_ids and second_ids - first_ids


def test_upsampling_repeats_rows_with_all_columns(spark):
    rows = [(1, "a b", None, None, 7, 8), (2, "c", None, "unwanted", 7, 8)]
    docs = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, size int, copies int")
    mixed = mix(docs, weights_by_source({None: 1}), share=10, max_epochs=3)
    assert (mixed.columns, mixed.collect()) == (docs.columns, rows[:1] * 3)


def test_sources_meet_targets_on_sample_documents(spark, data_root):
    plan = source_mix(spark, str(data_root / "sf0.01")).toPandas()
    source_stats = plan.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "sum"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert list(source_stats.taken) == pytest.approx(
        list(source_stats.target), rel=0.02
    )
    assert (plan.taken <= 2 * plan["size"]).all()


def test_empty_input_returns_empty_plan(spark):
    assert (
        build_mix_plan(
            spark.createDataFrame([], DOCUMENT_SCHEMA), round_robin_weights([1])
        ).collect()
        == []
    )
