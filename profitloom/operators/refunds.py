"""Refund events, candidate refund formulas and refund cohort analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, totals
from profitloom.functions.numbers import line_value, array_sum, number


def _sum_refund_lines_sql(line_amount: str, refunds: str = "refunds") -> str:
    return array_sum(
        refunds, "refund", array_sum("refund.refund_line_items", "line", line_amount)
    )


_PRICE_TIMES_QTY = line_value("line.line_item.price", "line.quantity")
_LINE_FIELD = "coalesce(line.subtotal, line.total, line.line_price, line.total_price, line.amount)"
_REFUND_FIELD = """coalesce(
    refund.total_price, refund.amount, refund.refund_amount, refund.subtotal, refund.total)"""
_DEDUPLICATED_REFUNDS = """filter(
    refunds, (r, pos) -> r.id IS NULL OR array_position(refunds.id, r.id) = pos + 1)"""

# Candidate formulas for the store's refund amount per order; reconciliation finds the closest match.
REFUND_FORMULAS = {
    "price_times_qty": _sum_refund_lines_sql(_PRICE_TIMES_QTY),
    "price_only": _sum_refund_lines_sql(number("line.line_item.price")),
    "dedup_refund_id": _sum_refund_lines_sql(_PRICE_TIMES_QTY, _DEDUPLICATED_REFUNDS),
    "line_fields": _sum_refund_lines_sql(
        f"IF({_LINE_FIELD} IS NULL, {_PRICE_TIMES_QTY}, {number(_LINE_FIELD)})"
    ),
    "refund_fields": array_sum("refunds", "refund", number(_REFUND_FIELD)),
    "subtotal_only": _sum_refund_lines_sql(number("line.subtotal")),
}

HAS_REFUNDS = "array_size(refunds) > 0"


def refund_events(orders: DataFrame) -> DataFrame:
    """Return one row per non-zero refund, booked on the refund date or, if missing, the order date."""
    return (
        orders.selectExpr("order_id", "date", "inline_outer(refund_events)")
        .selectExpr(
            "order_id",
            "refund_pos",
            "refund_id",
            "refund_date",
            "coalesce(refund_date, date) AS booked_date",
            "amount",
        )
        .filter("refund_pos IS NOT NULL")
    )


def events_within_days_sql(days: str | int) -> str:
    """Build SQL for the refund events booked at most `days` days after the order date."""
    lag_days = "datediff(coalesce(event.refund_date, date), date)"
    return f"filter(refund_events, event -> {lag_days} <= {days})"


def refunds_by_formula(orders: DataFrame) -> DataFrame:
    """Return the refund amount for each refunded order and formula."""
    stack_args = ", ".join(
        f"'{name}', {formula}" for name, formula in REFUND_FORMULAS.items()
    )
    return orders.filter(HAS_REFUNDS).selectExpr(
        "order_id", f"stack({len(REFUND_FORMULAS)}, {stack_args}) AS (formula, amount)"
    )


def refund_cohorts(orders: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute cumulative refunds by channel and order month for each horizon, in days since the sale."""
    exploded = orders.filter("date IS NOT NULL AND channel IS NOT NULL").selectExpr(
        "*",
        f"explode(array({', '.join(str(int(days)) for days in horizons)})) AS within_days",
    )
    order_refunds = exploded.selectExpr(
        "trunc(date, 'MM') AS month",
        "channel",
        "within_days",
        "before_refund",
        f"size({events_within_days_sql('within_days')}) > 0 AS refunded",
        f"{array_sum(events_within_days_sql('within_days'), 'e', 'e.amount')} AS refund_amount",
    )
    cohorts = order_refunds.groupBy("month", "channel", "within_days").agg(
        *alias_expressions(orders="count(*)"),
        *totals("before_refund"),
        *alias_expressions(refunded_orders="count_if(refunded)"),
        *totals("refund_amount"),
    )
    return cohorts.selectExpr(
        "*", "try_divide(double(refund_amount), double(before_refund)) AS refund_share"
    )
