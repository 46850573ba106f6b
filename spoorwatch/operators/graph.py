"""Graph algorithms for nodes connected by shared links.

The input is a bipartite table of (`node`, `link`) memberships, such as accounts and their IPs.
A link's nodes are never expanded into pairs, so cost stays linear even with millions per link.
Each iteration is written to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoorwatch.operators.hot_keys import known_input_size
from spoorwatch.operators.joins import SaltedJoin
from spoorwatch.operators.sequences import Sequences, total_count, running_min
from spoorwatch.sources.sinks import write_table
from spoorwatch.sources.storage import materialize, new_work_dir


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node except the minimum node of each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shrink path lengths geometrically.
    """
    by_link = _with_min_neighbour(
        memberships.selectExpr("link AS centre", "node AS neighbour")
    )
    edges = materialize(_build_edges(by_link, high="neighbour", low="least"), "edges")
    while True:
        n_endpoints, n_unconverged = _progress(edges)
        if n_unconverged == 0:
            break
        with known_input_size(n_endpoints):
            large_star = _with_min_neighbour(_symmetrize_edges(edges)).where(
                "neighbour > centre"
            )
            edges = _build_edges(
                large_star, high="neighbour", low="least(least, centre)"
            )
            small_star = _with_min_neighbour(edges.toDF("centre", "neighbour"))
            edges = _build_edges(
                small_star, high="if(neighbour = least, centre, neighbour)", low="least"
            )
        edges = materialize(edges, "edges")
    return edges.selectExpr("high AS node", "low AS component")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (`node`, `hops`, `source`) for the distinct `sources` and all nodes they can reach.

    Runs a multi-source breadth-first search with one iteration per hop. `source` is the nearest
    source, with ties broken by the smallest ID. Visited links and nodes are pruned whenever a
    quarter of the memberships have been traversed, so the rewrites cost only a few passes in total.
    """
    spark = memberships.sparkSession
    memberships = _filter_shared_links(
        materialize(memberships.distinct(), "memberships")
    )
    work_dir = new_work_dir(spark, "hops")
    min_source = F.min("source").alias("source")

    frontier = sources.selectExpr("node", "node AS source", "0L AS n_used")
    recent_nodes = frontier = write_table(frontier, f"{work_dir}/hops=0")
    n_traversed = None
    for hops in count(1):
        if n_traversed is None:
            by_node = SaltedJoin(memberships, ["node"])
            by_link = SaltedJoin(memberships, ["link"])
            n_traversed = 0
            n_memberships = memberships.count()
        links = by_node.join(frontier).groupBy("link").agg(min_source)
        # The graph is undirected, so any visited neighbour is in the current or previous frontier.
        neighbours = (
            by_link.join(links)
            .groupBy("node")
            .agg(min_source, F.count("*").alias("n_used"))
        )
        new_nodes = write_table(
            neighbours.join(recent_nodes, "node", "left_anti"),
            f"{work_dir}/hops={hops}",
        )
        (n_newly_traversed,) = new_nodes.agg(F.sum("n_used")).first()
        if not n_newly_traversed:
            break
        n_traversed += n_newly_traversed
        if 4 * n_traversed >= n_memberships:
            # Expanded nodes have only visited links, so pruning those links removes the nodes too.
            expanded_nodes = (
                spark.read.parquet(work_dir).where(F.col("hops") < hops).select("node")
            )
            visited = (
                by_node.join(expanded_nodes, "left_semi").select("link").distinct()
            )
            memberships = materialize(by_link.join(visited, "left_anti"), "unvisited")
            n_traversed = None
        frontier, recent_nodes = new_nodes, new_nodes.unionByName(frontier)
    return spark.read.parquet(work_dir).select(
        "node", F.col("hops").cast("int"), "source"
    )


def _filter_shared_links(memberships: DataFrame) -> DataFrame:
    """Drop single-node links, usually the majority, to avoid scanning them in every iteration."""
    with_counts = Sequences.of(memberships, ["link"], ["node"]).running(
        n_nodes=total_count()
    )
    return materialize(
        with_counts.rows.where("n_nodes > 1").select("node", "link"), "memberships"
    )


def _with_min_neighbour(df: DataFrame) -> DataFrame:
    """Add `least`, the minimum `neighbour` for each `centre`."""
    ordered = Sequences.of(df, ["centre"], ["neighbour"])
    return ordered.running(least=running_min("neighbour")).rows


def _build_edges(df: DataFrame, high: str, low: str) -> DataFrame:
    return (
        df.selectExpr(f"{high} AS high", f"{low} AS low")
        .where("high != low")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (centre, neighbour)")


def _progress(edges: DataFrame) -> tuple[int, int]:
    """Count edge endpoints and unconverged nodes, which have a smaller neighbour and degree > 1."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = by_node.agg(
        F.expr("count(*) AS degree"), F.expr("any(neighbour < centre) AS is_child")
    )
    return degrees.selectExpr(
        "sum(degree)", "count_if(is_child AND degree > 1)"
    ).collect()[0]
