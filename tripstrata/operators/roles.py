"""Join role-playing dimensions and unpivot rows by role."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

from tripstrata.functions import ColumnOrName, as_column


def join_roles(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a dimension once per role. `roles` maps each column prefix to a foreign key in `facts`."""
    for prefix, foreign_key in roles.items():
        prefixed_dimension = dimension.toDF(
            *(f"{prefix}_{name}" for name in dimension.columns)
        )
        facts = facts.join(
            prefixed_dimension, col(foreign_key) == col(f"{prefix}_{key}"), how
        )
    return facts


def unpivot_roles(
    df: DataFrame,
    roles: Mapping[str | int, Mapping[str, ColumnOrName]],
    *id_cols: ColumnOrName,
    name: str = "type",
) -> DataFrame:
    """Unpivot each row into one row per role in a single scan, whereas a union would scan once per role.

    `roles` maps each role to its output columns and their values. The role is written to column `name`.
    """
    columns = list(next(iter(roles.values())))
    stack_args = []
    for role, values in roles.items():
        stack_args += [lit(role), *(as_column(values[column]) for column in columns)]
    return df.select(
        *id_cols, stack(lit(len(roles)), *stack_args).alias(name, *columns)
    )
