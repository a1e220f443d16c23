"""All-pairs shortest paths for dense graphs, using blocked Floyd-Warshall.

Nodes are hashed into blocks, which partitions the distance matrix into tiles. Each iteration adds
one block of intermediate nodes and runs one task per tile, reading at most four tiles. There is
one iteration per block, regardless of path length or convergence rate.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from tripstrata.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITERATIONS_PER_LINEAGE_RESET = 8


def all_pairs_shortest_paths(
    edges: DataFrame, node_count: int, block_size: int = 160
) -> DataFrame:
    """Return the minimum path `weight` for each `source` and `target` connected by one or more edges.

    `edges` must have the same columns, with integer nodes, non-negative weights and no duplicate pairs.
    `node_count` is an upper bound that determines the number of blocks.
    """
    num_blocks = max(1, math.ceil(node_count / block_size))
    paths = edges.select(
        col("source").cast("long"),
        col("target").cast("long"),
        col("weight").cast("double"),
    )
    for pivot in range(num_blocks):
        tiled = (
            paths.withColumns(
                {
                    "source_block": _block_id("source", num_blocks),
                    "target_block": _block_id("target", num_blocks),
                }
            )
            .withColumn("tile_row", _target_blocks("source_block", pivot, num_blocks))
            .withColumn(
                "tile_column", _target_blocks("target_block", pivot, num_blocks)
            )
        )
        paths = tiled.groupBy("tile_row", "tile_column").applyInArrow(
            _make_tile_updater(pivot), "source long, target long, weight double"
        )
        if (pivot + 1) % _ITERATIONS_PER_LINEAGE_RESET == 0:
            paths = materialize(paths, "paths")
    return paths


def _block_id(node_col: str, num_blocks: int) -> Column:
    return pmod(F.hash(node_col), lit(num_blocks))


def _target_blocks(block_col: str, pivot: int, num_blocks: int) -> Column:
    """Replicate the pivot block's rows to every tile row, or its columns to every tile column."""
    return explode(
        when(col(block_col) == pivot, sequence(lit(0), lit(num_blocks - 1))).otherwise(
            array(block_col)
        )
    )


def _make_tile_updater(pivot: int) -> Callable[[pa.Table], pa.Table]:
    def update_tile(cells: pa.Table) -> pa.Table:
        endpoints = np.concatenate([cells["source"], cells["target"]])
        nodes, first_index, node_index = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        block_ids = np.concatenate([cells["source_block"], cells["target_block"]])[
            first_index
        ]
        distances = np.full((len(nodes), len(nodes)), math.inf)
        distances[node_index[: len(cells)], node_index[len(cells) :]] = cells["weight"]

        for node in np.flatnonzero(block_ids == pivot):
            distances = np.minimum(
                distances, distances[:, [node]] + distances[[node], :]
            )

        tile_mask = np.outer(
            block_ids == cells["tile_row"][0].as_py(),
            block_ids == cells["tile_column"][0].as_py(),
        )
        rows, columns = np.nonzero(tile_mask & (distances != math.inf))
        return pa.table(
            {
                "source": nodes[rows],
                "target": nodes[columns],
                "weight": distances[rows, columns],
            }
        )

    return update_tile
