"""Predict the fee of a marketplace order before it is settled.

Marketplaces charge a fixed fee plus a share of revenue, so each channel gets a linear model. The
ledger also contains outliers (reversals and misattributed charges), so the fit minimises absolute
rather than squared error. Each iteration is one aggregation that returns a row per channel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from profitloom.functions.columns import alias_expressions
from profitloom.functions.dates import date_literal
from profitloom.functions.text import literal
from profitloom.sinks.scratch import materialize

REFIT_ITERATIONS = 4

_MIN_RESIDUAL = 1e-3
_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class FeeModel:
    """A fixed fee and a rate per channel. Unseen channels fall back to the overall `flat_rate`."""

    flat_rate: float = 0.0
    lines: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def prediction(self) -> str:
        """SQL expression for the predicted fee of an order."""
        fee_expr = f"{self.flat_rate!r}D * before_refund"
        for channel, (fixed_fee, rate) in self.lines.items():
            fee_expr = f"IF(channel = {literal(channel)}, {fixed_fee!r}D + {rate!r}D * before_refund, {fee_expr})"
        return fee_expr


def fit(training: DataFrame) -> FeeModel:
    """Regress `total_fee` on `before_refund` using iteratively reweighted least squares."""
    flat_rate, scale = training.selectExpr(
        "coalesce(try_divide(double(sum(total_fee)), double(sum(before_refund))), 0)",
        "greatest(double(avg(abs(before_refund) + abs(total_fee))), 1)",
    ).first()
    model = FeeModel(flat_rate)
    moments = {
        "w": "w",
        "x": "w * x",
        "y": "w * y",
        "xx": "w * x * x",
        "xy": "w * x * y",
    }
    # Decimal sums make the fit independent of task completion order.
    sum_exprs = {
        name: f"double(sum(try_cast({term} AS decimal(38,12))))"
        for name, term in moments.items()
    }
    for _ in range(REFIT_ITERATIONS):
        weighted = training.selectExpr(
            "channel",
            f"before_refund / {scale!r}D AS x",
            f"total_fee / {scale!r}D AS y",
            f"1 / greatest(abs(total_fee - {model.prediction}) / {scale!r}D, {_MIN_RESIDUAL}) AS w",
        )
        channel_sums = (
            weighted.groupBy("channel").agg(*alias_expressions(**sum_exprs)).collect()
        )
        model = FeeModel(
            flat_rate,
            {
                row.channel: _fit_linear_regression(row, scale, flat_rate)
                for row in channel_sums
            },
        )
    return model


def _fit_linear_regression(
    sums: Row, scale: float, flat_rate: float
) -> tuple[float, float]:
    mean_x, mean_y = sums.x / sums.w, sums.y / sums.w
    variance = sums.xx / sums.w - mean_x**2
    covariance = sums.xy / sums.w - mean_x * mean_y
    rate = covariance / variance if variance > _MIN_VARIANCE else flat_rate
    return (mean_y - rate * mean_x) * scale, rate


def predict_fees(orders_with_fees: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on settled orders before `cutoff` and predict fees for all other orders.

    Settled orders on or after the cutoff are in the "test" split; the rest are "unsettled".
    """
    orders = materialize(
        orders_with_fees.selectExpr(
            "order_id",
            f"""CASE WHEN NOT has_fee_data THEN 'unsettled'
                WHEN date < {date_literal(cutoff)} THEN 'train' ELSE 'test' END AS split""",
            "channel",
            "before_refund",
            "total_fee",
        )
    )
    model = fit(orders.filter("split = 'train'"))
    return orders.filter("split != 'train'").selectExpr(
        "order_id",
        "split",
        "channel",
        "IF(split = 'test', total_fee, NULL) AS actual_fee",
        f"{model.prediction} AS predicted_fee",
        f"{FeeModel(model.flat_rate).prediction} AS flat_rate_fee",
    )


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and flat-rate baseline."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_orders",
        "avg(abs(predicted_fee - actual_fee)) AS model_error",
        "avg(abs(flat_rate_fee - actual_fee)) AS flat_rate_error",
    )
