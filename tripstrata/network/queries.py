"""Entry points that run the graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.network import zone_graph
from tripstrata.plans.silver import build_silver_view
from tripstrata.sources.tables import read_table


def zone_flow_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PageRank of each zone, weighted by trip counts."""
    return zone_graph.compute_pagerank(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )


def zone_travel_time_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the all-pairs shortest travel times between zones over observed routes."""
    return zone_graph.compute_shortest_travel_times(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )


def zone_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return zone communities: groups of zones whose trips mostly stay within the group."""
    return zone_graph.detect_zone_communities(
        build_silver_view(spark, sf_dir), read_table(spark, sf_dir, "zones")
    )
