"""Compare built-in queries with their equivalent SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spoorwatch.operators.hot_keys import HOT_KEY_ROWS_CONF
from spoorwatch.queries import all_queries, get_equivalent_sql
from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.compare import assert_equals_sql

QUERIES = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}
# Floating-point sums and means depend on summation order. All other doubles must match exactly.
ROUNDING_DIGITS = {"tracking_visit_surprise": 9, "lock_enforcement_replay": 3}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_awkward_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_CONF, 40)
    inputs = {
        "sample": (spark, data_root / "sf0.001"),
        "awkward_with_split_keys": (hot_key_session, edge_case_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name, tables):
        session, folder = inputs[tables]
        result = QUERIES[name](session, str(folder))
        return assert_equals_sql(
            result, get_equivalent_sql(QUERIES[name]), folder, ROUNDING_DIGITS.get(name)
        )

    pool = ThreadPoolExecutor(6)
    selected = [item for item in request.session.items if item.module is request.module]
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward_with_split_keys", "empty"])
def test_query_matches_equivalent_sql(request, comparisons, name, tables):
    n_rows = comparisons[request.node.nodeid].result()
    assert (
        n_rows > 0 or tables == "empty"
    ), f"{name} has nothing to find in these tables"
