"""Grid-based single-linkage clustering of 2D points, without pairwise comparisons.

Points are bucketed into square cells whose width equals the tolerance. All points in a cell match
each other, and any other matches must be in the eight adjacent cells. One sorted pass over two
cells determines whether they contain a matching pair, and the clusters are the connected
components of the cell graph.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tripstrata.functions.clock import timedelta_to_micros, time_bucket_start
from tripstrata.operators.components import connected_components
from tripstrata.workspace import materialize

# Offsets to four of the eight adjacent cells. The other four are covered by symmetry.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
# Width of the slices used to filter out isolated points, as a multiple of the tolerance.
_SLICE_WIDTH = 1000


def cluster_near_matches(
    points: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Add a cluster id, `chain`, to distinct points with timestamps `x` and `y` in epoch microseconds.

    Points with equal `keys` match if both timestamps differ by at most `tolerance`. All matched
    points are returned. An unmatched point is either dropped or assigned a singleton cluster.
    """
    candidates = materialize(
        _drop_isolated_points(points, keys, tolerance), "near-candidates"
    )
    components = connected_components(_build_cell_edges(candidates, keys, tolerance))
    bucketed = candidates.withColumn(
        "node",
        _cell_key(
            keys, time_bucket_start("x", tolerance), time_bucket_start("y", tolerance)
        ),
    )
    return bucketed.join(components, "node", "left").select(
        *points.columns, coalesce("component", "node").alias("chain")
    )


def _drop_isolated_points(
    points: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Drop points with no neighbour in `x`, which is most of them. Points near a slice boundary are kept."""
    slice_start = time_bucket_start("x", tolerance * _SLICE_WIDTH)
    slice_window = Window.partitionBy(*keys, "slice").orderBy("x")
    prev_x = coalesce(lag("x").over(slice_window), col("slice"))
    next_x = coalesce(
        lead("x").over(slice_window),
        col("slice") + timedelta_to_micros(tolerance * _SLICE_WIDTH),
    )
    return (
        points.withColumn("slice", slice_start)
        .withColumn("nearest", least(col("x") - prev_x, next_x - col("x")))
        .filter(col("nearest") <= timedelta_to_micros(tolerance))
        .select(*points.columns)
    )


def _build_cell_edges(
    points: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Build edges between adjacent cells that contain a matching pair of points.

    Offsets are measured from each point's own cell origin, in the direction from source cell to target
    cell. A target point matches a source point if and only if its offset is no greater on both axes.
    """
    width = timedelta_to_micros(tolerance)
    stack_args = ", ".join(
        f"{dx}, {dy}, {is_target}" for dx, dy in _DIRECTIONS for is_target in (0, 1)
    )
    step_x = col("dx") * lit(width).cast("long")
    step_y = col("dy") * lit(width).cast("long")
    is_target = col("far")
    point_offsets = points.select(
        *keys,
        "x",
        "y",
        expr(f"stack({2 * len(_DIRECTIONS)}, {stack_args}) AS (dx, dy, far)"),
    ).select(
        *keys,
        "dx",
        "dy",
        "far",
        (time_bucket_start("x", tolerance) - is_target * step_x).alias("cell_x"),
        (time_bucket_start("y", tolerance) - is_target * step_y).alias("cell_y"),
        (col("dx") * pmod("x", lit(width))).alias("ahead_x"),
        (col("dy") * pmod("y", lit(width))).alias("ahead_y"),
    )
    cell_pair_keys = [*keys, "cell_x", "cell_y", "dx", "dy"]
    min_target_offset = F.min(when(is_target == 1, col("ahead_y"))).over(
        Window.partitionBy(*cell_pair_keys).orderBy("ahead_x")
    )
    matched = point_offsets.withColumn("least_ahead", min_target_offset).filter(
        (is_target == 0) & expr("least_ahead <= ahead_y")
    )
    cell_x, cell_y = col("cell_x"), col("cell_y")
    source = _cell_key(keys, cell_x, cell_y)
    target = _cell_key(keys, cell_x + step_x, cell_y + step_y)
    return (
        matched.select(*cell_pair_keys)
        .distinct()
        .select(source.alias("source"), target.alias("target"))
    )


def _cell_key(keys: Sequence[str], x: Column, y: Column) -> Column:
    return struct(*keys, x.alias("cell_x"), y.alias("cell_y"))
