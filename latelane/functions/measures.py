"""SQL expressions shared across reports: filter predicates, ratios and monetary amounts."""

from __future__ import annotations

DELIVERED = "order_status = 'delivered'"
PENDING = "order_status IN ('processing', 'shipped')"
ELIGIBLE = "eligible_delivery = 1"
DELIVERY_GROUP = "if(is_late = 1, 'Late', 'On time')"
DELAY_DAYS = (
    "datediff(date(order_delivered_customer_date), date(order_estimated_delivery_date))"
)

SECONDS_PER_DAY = 86_400


def total(expr: str) -> str:
    """Sum `expr`, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)"


def exact_sum(cents: str) -> str:
    """Sum cents as a decimal, since ten of the largest valid amounts would overflow a bigint."""
    return f"sum(cast({cents} AS decimal(38, 0)))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide in double precision, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, returning null if the denominator is zero."""
    return ratio(f"100D * ({numerator})", denominator)


def cents_to_brl(cents: str) -> str:
    """Convert cents to BRL. Aggregate in integer cents first and convert last."""
    return f"({cents}) / 100D"


def if_delivered(expr: str) -> str:
    """Return `expr` for delivered orders, even those with invalid dates, and null otherwise."""
    return f"if({DELIVERED}, {expr}, NULL)"


def days_between(start: str, end: str) -> str:
    """Compute fractional days between timestamps. Unlike `timestampdiff`, this ignores the session time zone."""
    return f"double(cast({end} - {start} AS decimal(18, 6))) / {SECONDS_PER_DAY}"
