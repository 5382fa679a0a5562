"""A/B test of proactive delay notices: arm assignment and treatment effect estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from latelane.functions.columns import named_columns
from latelane.functions.measures import PENDING, ratio
from latelane.operators.customers import PERSON
from latelane.operators.facts import order_review_totals

ARMS = ("treatment", "control")
# Number of randomisation blocks per state.
PAIRING_BLOCKS = 4096


def _open_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(f"{PENDING} AND {PERSON} IS NOT NULL")


def assign_treatment_arms(orders: DataFrame, seed: int = 1) -> DataFrame:
    """Assign customers with open orders to 'treatment' or 'control', balanced to within one per state.

    Each state's customers are hashed into blocks, sorted by hash and assigned alternating arms. The
    unpaired customer from each odd-sized block moves to a per-state overflow block, so no window
    partition holds a whole state. Assignments are deterministic for a given `seed`.
    """
    customers = (
        _open_orders(orders)
        .groupBy(PERSON)
        .agg(
            *named_columns(customer_state="min(customer_state)", open_orders="count(*)")
        )
        .selectExpr(
            "*",
            f"xxhash64({seed:d}, {PERSON}) AS draw",
            f"pmod(draw, {PAIRING_BLOCKS}) AS block",
        )
    )
    block_partition = "PARTITION BY customer_state, block"
    row_number = f"row_number() OVER ({block_partition} ORDER BY draw, {PERSON})"
    is_unpaired = f"{row_number} = 1 AND count(*) OVER ({block_partition}) % 2 = 1"
    treatment_parity = f"pmod(xxhash64({seed:d}, customer_state, block), 2)"
    return customers.withColumn(
        "block", expr(f"if({is_unpaired}, -1, block)")
    ).selectExpr(
        PERSON,
        "customer_state",
        "open_orders",
        f"if({row_number} % 2 = {treatment_parity}, 'treatment', 'control') AS arm",
    )


def estimate_treatment_effect(
    assignments: DataFrame, orders: DataFrame, later_reviews: DataFrame
) -> DataFrame:
    """Estimate the difference in mean review score (treatment minus control), with a 95% confidence interval.

    Only orders open at assignment count. The randomisation unit is the customer, so scores are averaged
    per customer first. If no notices were sent, this is an A/A test that shows random variation alone.
    """
    reviewed = (
        _open_orders(orders)
        .select("order_id", PERSON)
        .join(order_review_totals(later_reviews), "order_id")
    )
    customers = assignments.join(
        reviewed.groupBy(PERSON).agg(*named_columns(score="avg(review_score)")),
        PERSON,
        "left",
    )

    def filter_by_arm(arm: str, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE arm = '{arm}')"

    metrics = {
        "people": "count(*)",
        "reviewed": "count(score)",
        "mean_review": "avg(score)",
    }
    variance = " + ".join(
        ratio(filter_by_arm(arm, "var_samp(score)"), filter_by_arm(arm, "count(score)"))
        for arm in ARMS
    )
    arm_metrics = {
        f"{arm}_{name}": filter_by_arm(arm, aggregate)
        for arm in ARMS
        for name, aggregate in metrics.items()
    }
    return customers.agg(
        *named_columns(**arm_metrics, margin=f"1.96 * sqrt({variance})")
    ).selectExpr(
        *arm_metrics,
        "treatment_mean_review - control_mean_review AS effect",
        "effect - margin AS effect_low",
        "effect + margin AS effect_high",
    )
