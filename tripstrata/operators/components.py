"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, stack, struct, xxhash64

from tripstrata.operators.roles import join_roles
from tripstrata.workspace import materialize, materialize_summary

EDGE_ENDPOINTS = {"source": "source", "target": "target"}
_ITERATIONS_PER_HASH = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Each edge from `source` to `target` and back, with its other columns."""
    endpoints = stack(lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in EDGE_ENDPOINTS)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected (`source`, `target`) edges with a representative node as its `component`.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours, then relabels
    the edges. Each new hash function removes a constant fraction of the nodes, so even a long chain takes
    O(log n) iterations, and fully contracted components drop out. A hash function is reused for a few
    iterations so that a hub's neighbourhood contracts into its lowest node. Hashing makes reruns deterministic.
    """
    edges = materialize(edges, "edges")
    contractions = []
    for iteration in count():
        seed = iteration // _ITERATIONS_PER_HASH
        min_neighbours = (
            symmetrize_edges(edges)
            .groupBy("source")
            .agg(F.min(_hash_ranked_node("target", seed)).alias("neighbour"))
        )
        representatives = min_neighbours.select(
            "source", least("neighbour", _hash_ranked_node("source", seed))["node"]
        )
        contractions.append(
            materialize_summary(
                representatives.toDF("node", "component"), "leaders", edges
            )
        )
        relabelled = (
            join_roles(edges, contractions[-1], "node", EDGE_ENDPOINTS)
            .select("source_component", "target_component")
            .toDF(*EDGE_ENDPOINTS)
        )
        edges = materialize_summary(
            relabelled.filter(col("source") != col("target")).distinct(), "edges", edges
        )
        if edges.isEmpty():
            break

    # Compose the contractions in reverse, so each join is only as large as that iteration's mapping.
    components = contractions.pop()
    for contraction in reversed(contractions):
        joined = join_roles(
            contraction, components, "node", {"final": "component"}, "left"
        )
        components = joined.select(
            "node", coalesce("final_component", "component").alias("component")
        )
    return components


def _hash_ranked_node(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )
