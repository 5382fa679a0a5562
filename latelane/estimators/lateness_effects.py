"""Estimate seller, destination state and month fixed effects on the late rate, each controlling for the other two.

This is a least-squares fit with one coefficient per seller, state and month. There may be millions of
sellers, so they are never collected to the driver: given the other effects, a seller's effect is its
mean residual. Only the vector of state and month effects is held on the driver. It is solved with the
conjugate gradient method, one pass over the sellers per iteration, and usually converges in a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.operators.frames import null_safe_join, union_all
from latelane.operators.sellers import aggregate_seller_deliveries
from latelane.session import materialize

# The fit converges when every level's mean fitted value is within this tolerance of its observed late rate.
TOLERANCE = 1e-7


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    order_counts: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs`, preconditioned by the order count of each level."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / order_counts
    for _ in range(10 * len(rhs) + 10):
        if np.all(np.abs(residual) <= TOLERANCE * order_counts):
            return solution
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / order_counts)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / order_counts
            + residual @ (residual / order_counts) / residual_norm_sq * direction
        )
    raise ArithmeticError("The lateness effects did not converge.")


def _index_factor_levels(cells: DataFrame) -> pa.Table:
    """Return the state and month levels with their order counts and index (`slot`) in the effects vector."""
    unpivot_sql = "stack(2, 'state', state, 'month', month) AS (factor, level)"
    counts = named_columns(eligible="sum(eligible)", late="sum(late)")
    levels = (
        cells.selectExpr(unpivot_sql, "eligible", "late")
        .groupBy("factor", "level")
        .agg(*counts)
        .toArrow()
    )
    return levels.append_column("slot", pa.array(range(len(levels)), pa.int32()))


def _group_cells_by_seller(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Collect each seller's cells into an array with at most one element per (state, month) pair."""
    for factor in ("state", "month"):
        level_indices = levels.filter(f"factor = '{factor}'").selectExpr(
            f"level AS {factor}", f"slot AS {factor}_slot"
        )
        cells = null_safe_join(cells, level_indices, [factor])
    cells_sql = "collect_list(struct(state_slot, month_slot, eligible, late))"
    return cells.groupBy("seller_id").agg(
        *named_columns(cells=cells_sql, eligible="sum(eligible)", late="sum(late)")
    )


def _fitted_late_orders_sql(effects: np.ndarray) -> str:
    """Return SQL for the late orders in a `cell` explained by the given state and month effects."""
    vector = f"array({', '.join(f'{effect!r}D' for effect in effects.tolist())})"
    return f"cell.eligible * ({vector}[cell.state_slot] + {vector}[cell.month_slot])"


def _seller_mean_sql(value_sql: str) -> str:
    return f"aggregate(cells, 0D, (so_far, cell) -> so_far + {value_sql}) / eligible"


def _sum_demeaned_values(
    sellers: DataFrame, value_sql: str, num_levels: int
) -> np.ndarray:
    """Sum a cell value per state and per month, after subtracting each seller's per-order mean."""
    # Wrapping the mean in explode() forces Spark to evaluate it once per seller rather than once per cell.
    means = sellers.selectExpr(
        "cells", f"explode(array({_seller_mean_sql(value_sql)})) AS mean"
    )
    demeaned = means.selectExpr("mean", "explode(cells) AS cell").selectExpr(
        "explode(array(cell.state_slot, cell.month_slot)) AS slot",
        f"{value_sql} - cell.eligible * mean AS excess",
    )
    totals = dict(demeaned.groupBy("slot").sum("excess").collect())
    return np.array([totals[index] for index in range(num_levels)])


def estimate_lateness_effects(
    seller_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the overall late rate and each level's effect. Each factor's effects have an order-weighted mean of 0."""
    spark = seller_orders.sparkSession
    cells = aggregate_seller_deliveries(
        seller_orders, sellers, state="customer_state", month="purchase_month"
    )
    cells = materialize(cells.select("seller_id", "state", "month", "eligible", "late"))
    levels = _index_factor_levels(cells)
    if not len(levels):
        return spark.createDataFrame(levels).selectExpr(
            "* EXCEPT (slot)", "0D AS effect"
        )
    seller_cells = materialize(
        _group_cells_by_seller(cells, spark.createDataFrame(levels))
    )

    order_counts = levels["eligible"].to_numpy()
    num_levels = len(levels)
    effects = _solve_conjugate_gradient(
        lambda vector: _sum_demeaned_values(
            seller_cells, _fitted_late_orders_sql(vector), num_levels
        ),
        _sum_demeaned_values(seller_cells, "cell.late", num_levels),
        order_counts,
    )
    is_state = levels["factor"].to_numpy() == "state"
    for factor_mask in (is_state, ~is_state):
        effects[factor_mask] -= np.average(
            effects[factor_mask], weights=order_counts[factor_mask]
        )
    overall_rate = float(levels["late"].to_numpy().sum() / order_counts.sum())

    state_month_effects = spark.createDataFrame(
        levels.drop_columns("slot").append_column("effect", pa.array(effects))
    )
    overall = state_month_effects.filter("factor = 'state'").agg(
        *named_columns(
            factor="'overall'",
            eligible="sum(eligible)",
            late="sum(late)",
            effect=f"{overall_rate!r}D",
        )
    )
    seller_effect_sql = f"late / eligible - {overall_rate!r}D - {_seller_mean_sql(_fitted_late_orders_sql(effects))}"
    seller_effects = seller_cells.select(
        *named_columns(factor="'seller'", level="seller_id"),
        "eligible",
        "late",
        *named_columns(effect=seller_effect_sql),
    )
    return union_all([seller_effects, state_month_effects, overall])
