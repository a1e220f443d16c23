"""Zone graph analyses. Each aggregates the trips to one edge per route before iterating."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tripstrata.functions.clock import SECOND
from tripstrata.functions.trips import MAX_TRIP_DURATION, trip_duration
from tripstrata.operators.closure import all_pairs_shortest_paths
from tripstrata.operators.communities import detect_communities
from tripstrata.operators.keyed import row_count
from tripstrata.operators.ranks import (
    ceil_div,
    floor_div,
    rank_distinct_values,
    value_at_rank,
)
from tripstrata.operators.walks import compute_expected_visits
from tripstrata.schema import ZONE_KEY
from tripstrata.workspace import materialize

_EDGE_KEYS = ["source", "target"]


def compute_pagerank(
    silver: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each zone, weighted by trip counts.

    The random walk follows an outgoing trip with probability `damping`. Otherwise, or in a zone with no
    outgoing trips, it restarts at a random zone. A zone's score is therefore proportional to its expected
    visits between restarts, which are computed by iterating over the route table until convergence.
    """
    routes = (
        _to_route_edges(silver).groupBy(*_EDGE_KEYS).agg(row_count().alias("trips"))
    )
    routes = materialize(
        routes.withColumn(
            "out_trips", F.sum("trips").over(Window.partitionBy("source"))
        ),
        "routes",
    )
    transitions = routes.withColumn("weight", damping * col("trips") / col("out_trips"))
    visits = compute_expected_visits(
        zones.select(col(ZONE_KEY).alias("node")), transitions
    )
    pickups = routes.groupBy(col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    return visits.join(pickups, "node", "left").select(
        col("node").alias(ZONE_KEY),
        coalesce("trips", lit(0)).alias("out_trips"),
        (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score"),
    )


def compute_shortest_travel_times(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the shortest travel time in `seconds` between all connected zones, breaking ties by fewest `hops`.

    The edge cost, `direct_seconds`, is the lower median of the route's trip durations.
    """
    durations = _to_route_edges(
        silver.withColumn("seconds", trip_duration().cast("long")), "seconds"
    ).filter(
        (col("source") != col("target"))
        & col("seconds").between(1, MAX_TRIP_DURATION // SECOND)
    )
    edges = materialize(
        rank_distinct_values(
            durations, _EDGE_KEYS, "seconds", floor_div(col("seconds"), 3600)
        )
        .groupBy(*_EDGE_KEYS)
        .agg(
            value_at_rank("seconds", ceil_div(col("group_rows"), 2)).alias(
                "direct_seconds"
            )
        ),
        "links",
    )
    # A shortest path has fewer hops than there are zones, so one encoded weight orders by seconds, then hops.
    zone_count = max(zones.count(), 1)
    weighted_edges = edges.withColumn("weight", col("direct_seconds") * zone_count + 1)
    paths = all_pairs_shortest_paths(weighted_edges, zone_count)
    cost = col("weight").cast("long")
    return (
        paths.filter(col("source") != col("target"))
        .join(edges, _EDGE_KEYS, "left")
        .select(
            col("source").cast("int").alias("from_id"),
            col("target").cast("int").alias("to_id"),
            floor_div(cost, zone_count).alias("seconds"),
            (cost % zone_count).cast("int").alias("hops"),
            "direct_seconds",
        )
    )


def detect_zone_communities(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone with its weighted degree (`trip_ends`) and its `community_id`.

    The search is seeded with the boroughs, so modularity is never lower than theirs. Each community is
    identified by its lowest zone id. A zone with no trips to or from other zones is a singleton community.
    """
    edges = (
        _to_route_edges(silver)
        .filter(col("source") != col("target"))
        .groupBy(*_EDGE_KEYS)
        .agg(row_count().alias("weight"))
    )
    borough_seeds = zones.select(
        col(ZONE_KEY).alias("node"), xxhash64("borough").alias("community")
    )
    members = detect_communities(edges, borough_seeds).select(
        col("node").cast("long").alias(ZONE_KEY),
        "degree",
        F.min("node").over(Window.partitionBy("community")).alias("lowest"),
    )
    return zones.join(members, ZONE_KEY, "left").select(
        ZONE_KEY,
        coalesce("degree", lit(0)).alias("trip_ends"),
        coalesce("lowest", ZONE_KEY).alias("community_id"),
    )


def _to_route_edges(trips: DataFrame, *extra_cols: str) -> DataFrame:
    return trips.select(
        col("pulocationid").alias("source"),
        col("dolocationid").alias("target"),
        *extra_cols
    )
