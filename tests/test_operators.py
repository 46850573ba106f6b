"""Compare cooldown, interval join, graph search and sequence mining with pure-Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from spoorwatch.operators.cooldown import apply_cooldown
from spoorwatch.operators.graph import connected_components, find_nearest_sources
from spoorwatch.operators.joins import interval_join
from spoorwatch.operators.subsequences import find_frequent_subsequences
from tests.events import values

EVENT_SCHEMA = "key int, time long, seq long"
MEMBERSHIP_SCHEMA = "node int, link int"


def random_events(seed, count, span):
    rng = random.Random(seed)
    return sorted(
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(span), seq) for seq in range(count)
    )


def test_cooldown_handles_long_event_chains(spark):
    events = random_events(0, count=400, span=500)
    expected = []
    for key, time, seq in events:
        if expected and expected[-1][0] == key and time - expected[-1][1] < 12:
            expected[-1][3] += 1
        else:
            expected.append([key, time, seq, 0])
    actual = apply_cooldown(
        spark.createDataFrame(events, EVENT_SCHEMA), ["key"], ["time", "seq"], 12
    )
    assert values(actual, "*") == list(map(tuple, expected))


@pytest.mark.usefixtures("key_layout")
@pytest.mark.parametrize("within", [1, 7])
def test_interval_join(spark, within):
    causes = random_events(1, count=150, span=60)
    effects = random_events(2, count=80, span=60)
    expected = [
        (cause[2], effect[2])
        for cause in causes
        for effect in effects
        if cause[0] == effect[0] and 0 < effect[1] - cause[1] < within
    ]
    join_inputs = [
        spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (causes, effects)
    ]
    pairs = interval_join(
        *join_inputs, ["key"], time="time", tiebreak="seq", within=within
    )
    assert values(pairs, "cause.seq", "effect.seq") == sorted(expected)


def compute_hop_distances(start, memberships):
    distances, frontier = {start: 0}, {start}
    while frontier:
        links = {link for node, link in memberships if node in frontier}
        frontier = {
            node for node, link in memberships if link in links
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, max(distances.values()) + 1))
    return distances


def test_connected_components_on_long_chain_hub_and_sparse_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(400), 400)
    memberships = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    memberships += [(node, -1) for node in range(1000, 1200)]
    memberships += [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(110)
    ]
    labels = {}
    for node, _ in sorted(memberships):
        if node not in labels:
            labels.update(dict.fromkeys(compute_hop_distances(node, memberships), node))
    actual = connected_components(spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA))
    assert values(actual, "*") == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_nearest_sources_break_ties_by_smallest_source_id(spark):
    rng = random.Random(4)
    memberships = [(rng.randrange(80), rng.randrange(50)) for _ in range(130)]
    sources = [*range(0, 80, 9), 999]
    nearest = {}
    for source in sources:
        for node, hops in compute_hop_distances(source, memberships).items():
            nearest[node] = min((hops, source), nearest.get(node, (hops, source)))
    actual = find_nearest_sources(
        spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA),
        spark.createDataFrame([(source,) for source in sources], "node int"),
    )
    assert values(actual, "*") == sorted(
        (node, *entry) for node, entry in nearest.items()
    )


def test_frequent_subsequences(spark):
    rng = random.Random(5)
    events = [
        (rng.randrange(40), n, rng.choice("aaabbcd" + chr(200 + n))) for n in range(240)
    ]
    groups = defaultdict(list)
    for group, _, item in events:
        groups[group].append(item)
    supports = Counter(
        (*steps, None, None)[:4]
        for items in groups.values()
        for length in (2, 3, 4)
        for steps in set(combinations(items, length))
    )
    df = spark.createDataFrame(events, "visit int, seq int, name string")
    actual = find_frequent_subsequences(df, "visit", ["seq"], "name", min_share=0.1)
    assert {tuple(row[:4]): row.support for row in actual.collect()} == {
        steps: support
        for steps, support in supports.items()
        if 10 * support >= len(groups)
    }
