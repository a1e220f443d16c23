"""Feature engineering shared by the models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    log1p,
    rint,
    signum,
    when,
    xxhash64,
)

from tripstrata.functions import ColumnOrName, as_column
from tripstrata.functions.money import is_finite
from tripstrata.operators.broadcasts import broadcast_if_small
from tripstrata.operators.keyed import row_count
from tripstrata.operators.roles import unpivot_roles
from tripstrata.workspace import materialize


@dataclass(frozen=True)
class GroupEffects:
    """Target encoding: the difference between each target's group mean and its global mean.

    Effects of small groups are shrunk towards 0. They are kept in a lookup table and joined to
    the input, so high-cardinality groupings are supported.
    """

    groupings: Mapping[str, Sequence[ColumnOrName]]
    table: DataFrame
    means: dict[str, float]
    rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        groupings: Mapping[str, Sequence[ColumnOrName]],
        targets: Mapping[str, Column],
        prior_rows: float,
    ) -> "GroupEffects":
        """Fit all groupings in one scan. A group with `prior_rows` rows is shrunk to half its raw effect."""
        levels = {
            index: {"level": _category_hash(columns)}
            for index, columns in enumerate(groupings.values())
        }
        aggregates = {f"sum_{name}": F.sum(name) for name in targets} | {
            f"count_{name}": count(name) for name in targets
        }
        targets_df = df.withColumns(
            {name: value.cast("double") for name, value in targets.items()}
        )
        table = materialize(
            unpivot_roles(targets_df, levels, *targets, name="grouping")
            .groupBy("grouping", "level")
            .agg(
                row_count().alias("rows"),
                *(value.alias(name) for name, value in aggregates.items()),
            ),
            "group-effects",
        )
        totals = (
            table.filter("grouping = 0")
            .agg(*(F.sum(name).alias(name) for name in ["rows", *aggregates]))
            .first()
        )
        means = {
            name: (totals[f"sum_{name}"] or 0.0) / (totals[f"count_{name}"] or 1)
            for name in targets
        }
        effects = [
            (
                (col(f"sum_{name}") - col(f"count_{name}") * mean)
                / (col(f"count_{name}") + prior_rows)
            ).alias(name)
            for name, mean in means.items()
        ]
        table = broadcast_if_small(table.select("grouping", "level", *effects))
        return cls(groupings, table, means, totals["rows"] or 0)

    @property
    def columns(self) -> list[str]:
        return [
            f"{grouping}_{target}"
            for grouping in self.groupings
            for target in self.means
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the effects to `df` as `<grouping>_<target>` columns. Unseen groups get 0."""
        for index, (grouping, columns) in enumerate(self.groupings.items()):
            effects = self.table.filter(col("grouping") == index).select(
                "level",
                *(col(target).alias(f"{grouping}_{target}") for target in self.means),
            )
            df = df.join(effects, _category_hash(columns) == col("level"), "left").drop(
                "level"
            )
        return df.withColumns({name: coalesce(name, lit(0.0)) for name in self.columns})


@dataclass(frozen=True)
class Moments:
    """The mean vector and covariance matrix of a set of columns."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], weight: str = "1D") -> "Moments":
        """Compute the moments in one aggregation. `columns` must hold finite doubles; `weight` is a SQL expression."""
        terms = ["1D", *columns]
        products = (
            f"sum(weight * {left} * {right})"
            for left, right in combinations_with_replacement(terms, 2)
        )
        totals = (
            df.selectExpr(*columns, f"{weight} AS weight").selectExpr(*products).first()
        )
        sums = np.zeros((len(terms), len(terms)))
        sums[np.triu_indices(len(terms))] = [value or 0.0 for value in totals]
        means = (sums + np.triu(sums, 1).T) / (sums[0, 0] or 1)
        return cls(means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def aggregate_weighted_rows(
    df: DataFrame, features: Sequence[str], label: Column, tasks: int | None = None
) -> DataFrame:
    """Aggregate rows with the same coarsely binned features and label into one row, with their count as `weight`.

    The cost of each training iteration is then bounded by the bins rather than the trip count. The result
    is partitioned and sorted by value, so the model does not depend on the input file layout.
    `tasks` is the number of partitions and defaults to `spark.sql.shuffle.partitions`.
    """
    weighted_df = df.groupBy(*features, label.cast("double").alias("label")).agg(
        row_count().cast("double").alias("weight")
    )
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return assemble_features(
        weighted_df.repartition(tasks, *features).sortWithinPartitions(
            *features, "label"
        ),
        features,
    )


def linear_score(
    features: Sequence[str], weights: np.ndarray, intercept: float = 0.0
) -> Column:
    """Express a linear model as column arithmetic to avoid building a vector per row."""
    return sum(
        (col(name) * weight for name, weight in zip(features, weights.tolist())),
        lit(float(intercept)),
    )


def round_to_bin(value: ColumnOrName, bins_per_unit: int) -> Column:
    """Round `value` to the nearest multiple of 1 / `bins_per_unit`."""
    return rint(as_column(value) * bins_per_unit) / bins_per_unit


def signed_log(value: ColumnOrName) -> Column:
    """Apply a signed log1p transform, which supports zero and negative values. Return null for non-finite values."""
    value = as_column(value)
    return when(is_finite(value), signum(value) * log1p(F.abs(value)))


def _category_hash(columns: Sequence[ColumnOrName]) -> Column:
    return xxhash64(*columns, *map(isnull, columns))
