"""Helpers for inspecting executed Spark query plans."""

import io
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# The JVM interprets methods above this size instead of JIT-compiling them, which is about ten times slower.
MAX_JIT_METHOD_BYTES = 8000
_UNPARTITIONED_WINDOW_PATTERN = r"Window .*\n.*Sort .*\n(.*(AQEShuffleRead|QueryStage).*\n)*.*Exchange SinglePartition"


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the `explain` output, keeping only the final AQE plan if the DataFrame has been executed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def assert_plan_scales(df: DataFrame, write_plans: Iterable[str] = ()) -> None:
    """Assert that the executed plan and any intermediate `write_plans` have no scalability anti-patterns."""
    for plan in (get_explain_output(df), *write_plans):
        assert not re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(_UNPARTITIONED_WINDOW_PATTERN, plan)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
    )
    assert max(map(int, method_sizes), default=0) <= MAX_JIT_METHOD_BYTES
