"""Tests that large catalogs run in full and that planning scales with catalog size."""

import random
import time

import pytest

from spoorwatch.catalog import queries
from spoorwatch.sources.schemas import LOGIN, PATTERN_DEFINITION
from tests.awkward_tables import write_parquet
from tests.events import values


def write_tables(folder, stage_lists):
    rng = random.Random(0)
    logins = [
        (
            n,
            f"u{n % 3}",
            rng.choice(["FAIL", "SUCCESS"]),
            n,
            f"{rng.randrange(110)}.0.0.1",
            1,
        )
        for n in range(300)
    ]
    patterns = [
        (f"p{n}", "user_id", 50, stages) for n, stages in enumerate(stage_lists)
    ]
    write_parquet(folder / "login_events.parquet", LOGIN, logins)
    write_parquet(folder / "pattern_catalog.parquet", PATTERN_DEFINITION, patterns)
    return [
        (seq, user, status, int(ip.split(".")[0]))
        for seq, user, status, _, ip, _ in logins
    ]


def make_network_stage(prefix):
    return ("network", None, f"{prefix}.", None, None)


@pytest.mark.parametrize(
    "query", [queries.pattern_catalog_matches, queries.pattern_catalog_stream]
)
def test_100_relaxed_patterns_match_within_time_limit(spark, tmp_path, query):
    failure_stage = ("miss", "FAIL", None, None, None)
    logins = write_tables(
        tmp_path, [[failure_stage, make_network_stage(n)] for n in range(100)]
    )
    expected = {}
    for first_seq, user, status, _ in logins:
        for last_seq, other_user, _, network in logins[first_seq + 1 : first_seq + 50]:
            if status == "FAIL" and other_user == user and network < 100:
                expected.setdefault((f"p{network}", first_seq), last_seq)

    start_time = time.monotonic()
    actual = values(
        query(spark, str(tmp_path)), "pattern_name", "first_seq", "last_seq"
    )
    assert actual == sorted(
        (*match_key, last_seq) for match_key, last_seq in expected.items()
    )
    assert time.monotonic() - start_time < 60


def test_catalog_supports_more_than_1000_patterns(spark, tmp_path):
    logins = write_tables(
        tmp_path, [[make_network_stage(1000 - n)] for n in range(1001)]
    )
    report = queries.pattern_catalog_validation(spark, str(tmp_path)).collect()
    assert [row.verdict for row in report] == ["ok"] * 1001
    assert sum(row.n_starts for row in report) == len(logins)
    actual = queries.pattern_catalog_matches(spark, str(tmp_path))
    expected = [(f"p{1000 - network}", seq) for seq, _, _, network in logins]
    assert values(actual, "pattern_name", "first_seq") == sorted(expected)
