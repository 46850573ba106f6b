"""Compare the matcher with a brute-force reference implementation.

Inputs are random events with ties, nulls and extreme timestamps.
"""

import random
from collections import Counter, defaultdict, namedtuple

import pytest
from pyspark.sql import functions as F

from spoorwatch import Pattern, match, match_all, match_events
from spoorwatch.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP
from spoorwatch.plans.pattern import Stage

pytestmark = pytest.mark.usefixtures("key_layout")

Event = namedtuple("Event", "seq key time kind owner")
SCHEMA = "seq long, key string, time long, kind string, owner string"


def random_events(seed, count=260):
    rng = random.Random(seed)
    return [
        Event(
            seq,
            rng.choice(
                ["hot", "hot", "hot", "hot", "warm", "warm", "", f"rare{seq % 9}", None]
            ),
            rng.choice(
                [rng.randrange(-20, 120)] * 20
                + [50] * 5
                + [MIN_TIMESTAMP, MAX_TIMESTAMP, None]
            ),
            rng.choice(["a"] * 12 + ["b"] * 8 + ["c", None]),
            rng.choice(["x"] * 6 + ["y", None]),
        )
        for seq in rng.sample(range(10 * count), count)
    ]


def group_and_sort_by_key(events, keyed=True):
    groups = defaultdict(list)
    for event in events:
        if event.time is not None and (event.key is not None or not keyed):
            groups[event.key if keyed else None].append(event)
    return [sorted(group, key=lambda e: (e.time, e.seq)) for group in groups.values()]


def find_staged_matches(sequence, steps, bound):
    for start, event in enumerate(sequence):
        if event.kind != steps[0][0]:
            continue
        matched_indices = [start]
        for kind, strict in steps[1:]:
            candidates = range(matched_indices[-1] + 1, len(sequence))
            eligible = [
                i
                for i in candidates[: 1 if strict else None]
                if sequence[i].kind == kind
            ]
            if not eligible:
                break
            matched_indices.append(eligible[0])
        else:
            if bound is None or sequence[matched_indices[-1]].time - event.time < bound:
                yield tuple(sequence[index].seq for index in matched_indices)


def find_repetition_matches(sequence, kind, count, bound, varying=False):
    eligible = [event for event in sequence if event.kind == kind]
    for first in range(len(eligible)):
        for last in range(first + count - 1, len(eligible)):
            window = eligible[first : last + 1]
            within_bound = bound is None or window[-1].time - window[0].time < bound
            if within_bound and (
                not varying or len({e.owner for e in window} - {None}) > 1
            ):
                yield tuple(event.seq for event in window)


def build_staged_pattern(steps, bound):
    conditions = {kind: F.col("kind") == kind for kind, _ in steps}
    stages = [
        Stage(f"s{i}", conditions[kind], strict)
        for i, (kind, strict) in enumerate(steps)
    ]
    return Pattern(tuple(stages), bound)


@pytest.mark.parametrize("seed", range(4))
def test_match_all_with_mixed_patterns(spark, seed):
    rng = random.Random(seed)
    events = random_events(seed)
    definitions = {
        f"p{index}": (
            [
                (rng.choice("aaabbc"), rng.random() < 0.4)
                for _ in range(rng.randint(1, 5))
            ],
            rng.choice([1, 8, 40, MAX_TIMESTAMP, None]),
        )
        for index in range(5)
    }
    patterns = {
        name: build_staged_pattern(*definition)
        for name, definition in definitions.items()
    }
    df = spark.createDataFrame(events, SCHEMA)
    actual = match_all(
        df, patterns, key="key", time="time", carry=["seq"], with_events=True
    )
    expected = Counter(
        (name, seqs)
        for name, definition in definitions.items()
        for sequence in group_and_sort_by_key(events)
        for seqs in find_staged_matches(sequence, *definition)
    )
    assert expected
    assert (
        Counter((r.pattern, tuple(e.seq for e in r.events)) for r in actual.collect())
        == expected
    )

    endpoints = match_all(df, patterns, key="key", time="time")
    endpoints = endpoints.select(
        "pattern", "first_event.seq", "last_event.seq", "n_events"
    )
    assert sorted(map(tuple, endpoints.collect())) == sorted(
        (name, seqs[0], seqs[-1], len(seqs)) for name, seqs in expected
    )


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize(
    "steps",
    [
        [("a", False), ("a", True), ("a", True), ("a", True)],
        [("b", False), ("b", False), ("b", False)],
        [("a", False), ("c", False), ("a", True), ("c", False)],
        [("a", False), ("c", False)],
        [("a", False), ("c", False), ("b", False)],
    ],
    ids=["strict", "relaxed", "mixed", "rare_follower", "rare_middle"],
)
def test_match_with_single_pattern(spark, steps, keyed):
    events = random_events(7)
    actual = match(
        spark.createDataFrame(events, SCHEMA),
        build_staged_pattern(steps, 90),
        key="key" if keyed else (),
        time="time",
    )
    expected = Counter(
        seqs
        for sequence in group_and_sort_by_key(events, keyed)
        for seqs in find_staged_matches(sequence, steps, 90)
    )
    assert expected
    seq_columns = [f"s{index}.seq" for index in range(len(steps))]
    assert Counter(map(tuple, actual.select(*seq_columns).collect())) == expected


@pytest.mark.parametrize(
    ("seed", "longest_per_end"), [(0, False), (1, False), (1, True)]
)
def test_match_all_with_repeated_patterns(spark, seed, longest_per_end):
    events = random_events(seed)
    definitions = {
        "plain": ("a", 3, 10, False),
        "varied": ("a", 2, 12, True),
        "single": ("c", 1, 1, False),
        "unbounded": ("b", 20, None, False),
    }
    patterns = {
        name: Pattern(
            (Stage("run", F.col("kind") == kind),),
            bound,
            count,
            F.col("owner") if varied else None,
        )
        for name, (kind, count, bound, varied) in definitions.items()
    }
    df = spark.createDataFrame(events, SCHEMA)
    actual = match_all(
        df, patterns, key="key", time="time", longest_per_end=longest_per_end
    )
    expected = Counter(
        (name, seqs[0], seqs[-1], len(seqs))
        for name, definition in definitions.items()
        for sequence in group_and_sort_by_key(events)
        for seqs in find_repetition_matches(sequence, *definition)
    )
    if longest_per_end:
        by_length = sorted(expected, key=lambda row: row[3])
        expected = Counter({(row[0], row[2]): row for row in by_length}.values())
    actual = actual.select("pattern", "first_event.seq", "last_event.seq", "n_events")
    assert Counter(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("varied", [False, True])
@pytest.mark.parametrize("longest_only", [False, True])
def test_match_events_with_repeated_stage(spark, longest_only, varied):
    events = random_events(3, count=400)
    base_pattern = Pattern.begin("run", F.col("kind") == "a")
    pattern = base_pattern.times_or_more(
        4, varying=F.col("owner") if varied else None
    ).within(9)
    actual = match_events(
        spark.createDataFrame(events, SCHEMA),
        pattern,
        key="key",
        time="time",
        longest_only=longest_only,
    )
    matches = [
        m
        for group in group_and_sort_by_key(events)
        for m in find_repetition_matches(group, "a", 4, 9, varied)
    ]
    if longest_only:
        matches = [
            m for m in matches if not any(set(m) < set(other) for other in matches)
        ]
    expected = Counter(
        (seqs[0], len(seqs), event_no, seq)
        for seqs in matches
        for event_no, seq in enumerate(seqs, start=1)
    )
    actual = actual.select("first_event.seq", "n_events", "event_no", "event.seq")
    assert Counter(map(tuple, actual.collect())) == expected
