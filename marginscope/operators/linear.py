"""Solver for large sparse linear systems, with vectors stored as DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from marginscope.functions.arithmetic import or_zero
from marginscope.sources.scratch import IterationState


def conjugate_gradients(
    equations: DataFrame,
    multiply: Callable[[DataFrame], DataFrame],
    max_residual: float,
    max_passes: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system, iterating until no absolute residual exceeds ``max_residual``.

    ``equations`` has a unique ``key``, the right-hand side ``target`` and an approximate ``diagonal`` for Jacobi
    preconditioning. ``multiply`` takes a vector as ``key`` and ``value`` and returns the matrix-vector ``product`` for
    every key. The result has ``key`` and ``solution``. Uses the Chronopoulos-Gear variant, in which each iteration
    needs one matrix-vector product and all inner products can be computed while its result is written.
    """
    iteration_state = IterationState("gradients")
    zeros = dict.fromkeys(("solution", "course", "response"), lit(0.0))
    state = equations.selectExpr("key", "diagonal", "target AS residual").withColumns(
        zeros
    )
    prev_gamma = alpha = None
    for _ in range(max_passes):
        state = state.drop("product").withColumn("value", expr("residual / diagonal"))
        state, metrics = iteration_state.save(
            state.join(multiply(state.select("key", "value")), "key"),
            worst=or_zero(F.max(F.abs("residual"))),
            fit=F.sum(expr("residual * value")),
            curvature=F.sum(expr("product * value")),
        )
        if metrics["worst"] <= max_residual:
            return state.select("key", "solution")

        gamma = metrics["fit"]
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (
            metrics["curvature"] - (beta * gamma / alpha if alpha else 0.0)
        )
        prev_gamma = gamma
        state = state.withColumns(
            {
                "course": col("value") + beta * col("course"),
                "response": col("product") + beta * col("response"),
            }
        )
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * col("course"),
                "residual": col("residual") - alpha * col("response"),
            }
        )
    raise RuntimeError(f"conjugate gradients did not converge in {max_passes} passes")
