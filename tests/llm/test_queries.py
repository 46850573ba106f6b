import os
import subprocess
import sys
from pathlib import Path

import pytest

from spoorwatch.llm import queries
from spoorwatch.queries import get_equivalent_sql
from tests.compare import assert_equals_sql


@pytest.mark.parametrize("query", [queries.top_inner_products, queries.substring_dedup])
def test_query_matches_equivalent_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    assert (
        assert_equals_sql(
            query(spark, str(data_dir)), get_equivalent_sql(query), data_dir
        )
        > 0
    )


def test_queries_run_without_package_installed_on_executors(data_root, tmp_path):
    script = f"""if True:
        import inspect, sys
        sys.path.insert(0, {str(Path(__file__).parents[2])!r})
        from pyspark.sql import SparkSession
        from spoorwatch.llm import queries
        settings = {{"spark.ui.enabled": False, "spark.sql.shuffle.partitions": 2}}
        spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if query.__module__ == queries.__name__ and not name.startswith("_"):
                assert query(spark, {str(data_root / "sf0.001")!r}).collect()
    """
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
