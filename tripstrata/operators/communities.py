"""Community detection on weighted graphs by parallel greedy modularity optimization.

A change either moves a node to an existing or new community, or merges two communities. Concurrent
changes can conflict, so in each iteration a community acts only as a source or only as a target,
depending on its best change. Edges between moved nodes can then only increase the gain, and the
volume penalty between concurrent changes is charged to the lower-ranked ones. Each iteration
therefore raises modularity by at least its best gain, which guarantees termination.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tripstrata.operators.components import (
    EDGE_ENDPOINTS,
    symmetrize_edges,
    connected_components,
)
from tripstrata.operators.roles import join_roles
from tripstrata.workspace import materialize


def detect_communities(
    edges: DataFrame, seeds: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return each non-isolated `node` with its weighted `degree` and its `community`.

    `edges` has `source`, `target` and `weight`, with no self-loops; direction is ignored. `seeds` assigns
    an initial integer `community` to every `node`, and modularity never drops below that baseline. Each
    resulting community is connected, and no remaining change raises modularity by more than `tolerance`.
    """
    edges = materialize(
        symmetrize_edges(edges)
        .groupBy(*EDGE_ENDPOINTS)
        .agg(F.sum("weight").alias("weight")),
        "graph",
    )
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members = materialize(
        degrees.join(seeds.select("node", col("community").cast("long")), "node"),
        "members",
    )
    total_degree = float(members.agg(F.sum("degree")).first()[0] or 1)

    for iteration in count():
        changes = _select_compatible_changes(
            _find_best_changes(edges, members, total_degree, iteration)
        )
        changes = materialize(changes, "changes")
        if not changes.filter(col("gain") > tolerance).isEmpty():
            members = materialize(_apply_changes(changes, members), "members")
            continue
        # Splitting a community into connected components also raises modularity and may enable more changes.
        components = materialize(
            _split_disconnected_communities(edges, members), "members"
        )
        if components.agg(
            count_distinct("part") == count_distinct("community")
        ).first()[0]:
            return members
        members = components.select("node", "degree", col("part").alias("community"))


def _find_best_changes(
    edges: DataFrame, members: DataFrame, total_degree: float, iteration: int
) -> DataFrame:
    """Return the best positive-gain change for each `node`, or for the whole `home` community if `node` is null."""
    community_edges = join_roles(
        edges, members.select("node", "community"), "node", EDGE_ENDPOINTS
    ).select(
        col("source").alias("node"),
        col("source_community").alias("home"),
        col("target_community").alias("goal"),
        "weight",
    )
    community_weights = community_edges.groupingSets(
        [["node", "home", "goal"], ["home", "goal"]], "node", "home", "goal"
    ).agg(F.sum("weight").alias("weight"))
    singleton_moves = members.select(
        "node", "community", xxhash64("node", lit(iteration)), lit(0)
    )

    move_window = Window.partitionBy("node", "home")
    internal_weight = when(
        isnotnull("node") & (col("goal") == col("home")), col("weight")
    ).otherwise(0)
    candidates = community_weights.union(singleton_moves).withColumns(
        {
            "size": F.sum("weight").over(move_window) / total_degree,
            "left_behind": F.sum(internal_weight).over(move_window),
        }
    )
    volumes = members.groupBy("community").agg(
        (F.sum("degree") / total_degree).alias("size")
    )
    volume_delta = coalesce("goal_size", lit(0.0)) - col("home_size") + col("size")
    gain = 2 * (
        (col("weight") - col("left_behind")) / total_degree - col("size") * volume_delta
    )
    return (
        join_roles(
            candidates, volumes, "community", {"home": "home", "goal": "goal"}, "left"
        )
        .withColumn("gain", gain)
        .filter((col("goal") != col("home")) & (col("gain") > 0))
        .groupBy("node", "home")
        .agg(F.max(struct("gain", "goal", "size")).alias("best"))
        .select("node", "home", "best.*")
    )


def _select_compatible_changes(changes: DataFrame) -> DataFrame:
    """Select changes that can be applied concurrently, always including the one with the highest gain."""
    source_role = when(isnull("node"), "merges").otherwise("gives")
    change_roles = changes.select(
        "*",
        stack(lit(2), "home", source_role, "goal", lit("receives")).alias(
            "community", "part"
        ),
    )
    priority_order = [desc("gain"), "home", "node"]
    selected_role = first("part").over(
        Window.partitionBy("community").orderBy(*priority_order)
    )
    preceding_window = (
        Window.partitionBy("community")
        .orderBy(*priority_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        change_roles.withColumn("wanted", selected_role)
        .filter(col("part") == col("wanted"))
        .withColumn("ahead", coalesce(F.sum("size").over(preceding_window), lit(0.0)))
        .groupBy(*changes.columns)
        .agg(F.count("part").alias("sides"), F.sum("ahead").alias("ahead"))
        .filter((col("sides") == 2) & (col("gain") > 2 * col("size") * col("ahead")))
        .select("node", "home", "goal", "gain")
    )


def _apply_changes(changes: DataFrame, members: DataFrame) -> DataFrame:
    moves = changes.select("node", col("goal").alias("moved_to"))
    merges = changes.filter(isnull("node")).select(
        col("home").alias("community"), col("goal").alias("merged_to")
    )
    return (
        members.join(moves, "node", "left")
        .join(merges, "community", "left")
        .select(
            "node",
            "degree",
            coalesce("moved_to", "merged_to", "community").alias("community"),
        )
    )


def _split_disconnected_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    internal_edges = join_roles(edges, members, "node", EDGE_ENDPOINTS).filter(
        col("source_community") == col("target_community")
    )
    components = connected_components(
        internal_edges.filter(col("source") < col("target")).select(*EDGE_ENDPOINTS)
    )
    component_id = coalesce("component", "node").cast("long").alias("part")
    return members.join(components, "node", "left").select(
        *members.columns, component_id
    )
