"""Connected components of sellers linked by multi-seller orders, which seller rankings have to exclude."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.operators.frames import union_all
from latelane.operators.graph import connected_components
from latelane.operators.skew import auto_salted_join
from latelane.session import materialize

# Number of salt buckets per group when joining group totals back to the members.
GROUP_SALT_BUCKETS = 256


def seller_groups(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each seller with its group's minimum seller ID, size, late orders and multi-seller late orders.

    Each seller in an order gets one edge to the order's anchor (its minimum seller ID) instead of pairwise
    edges, so the edge count of a bulk order is linear in its number of sellers.
    """
    seller_items = items.filter("seller_id IS NOT NULL").select(
        "order_id", "order_item_id", "seller_id"
    )
    late_orders = orders.filter("is_late = 1").selectExpr("order_id", "true AS late")
    anchors = seller_items.groupBy("order_id").agg(
        *named_columns(
            anchor="min(seller_id)", shared="min(seller_id) <> max(seller_id)"
        )
    )
    anchors = materialize(
        anchors.join(late_orders, "order_id", "left").filter("shared OR late")
    )

    multi_seller_items = auto_salted_join(
        seller_items, anchors.filter("shared"), "order_id", spread_by=["order_item_id"]
    )
    edges = multi_seller_items.selectExpr(
        "anchor AS one", "seller_id AS other"
    ).distinct()
    components = connected_components(edges)

    # All sellers of an order are in the same group, so attributing it to its anchor counts it once per group.
    anchor_orders = anchors.selectExpr("anchor AS seller_id", "late", "shared")
    members = materialize(
        union_all([seller_items.select("seller_id"), anchor_orders])
        .groupBy("seller_id")
        .agg(
            *named_columns(
                late_orders="count_if(late)",
                shared_late_orders="count_if(late AND shared)",
            )
        )
        .join(components.toDF("seller_id", "component"), "seller_id", "left")
        .selectExpr(
            "* EXCEPT (component)",
            "coalesce(component, seller_id) AS component",
            f"pmod(xxhash64(seller_id), {GROUP_SALT_BUCKETS}) AS share",
        )
    )
    component_window = "OVER (PARTITION BY component)"
    group_totals = members.groupBy("component", "share").agg(
        *named_columns(
            group_id="component",
            group_size=f"sum(count(*)) {component_window}",
            group_late_orders=f"sum(sum(late_orders)) {component_window}",
            group_shared_late_orders=f"sum(sum(shared_late_orders)) {component_window}",
        )
    )
    return members.join(group_totals, ["component", "share"]).select(
        "seller_id", *group_totals.columns[2:]
    )
