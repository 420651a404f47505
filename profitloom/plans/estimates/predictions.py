"""Prediction jobs, each using a holdout period to measure error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from profitloom.models import order_fees, order_forecast, refund_risk
from profitloom.operators.fees import marketplace_orders
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output


def order_fee_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: dt.date = dt.date(2026, 7, 1),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each marketplace order's fee, training on orders settled before `cutoff`.

    Publishes `order_fee_predictions` and `order_fee_errors` (holdout errors for the model and the
    flat-rate baseline).
    """
    orders = marketplace_orders(
        Books(spark, data_dir, settings).orders_with_fees, settings
    )
    predictions = order_fees.predict_fees(orders, cutoff)
    return Output(spark, out_dir).publish(
        order_fee_predictions=predictions.drop("flat_rate_fee"),
        order_fee_errors=order_fees.holdout_errors(predictions),
    )


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_start: dt.date = dt.date(2026, 6, 1),
    test_end: dt.date = dt.date(2026, 6, 30),
    within_days: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability of a refund within `within_days` for orders from `test_start` on.

    Publishes `refund_risks` and `refund_risk_quality` (ranking and calibration metrics).
    """
    orders = Books(spark, data_dir, settings).orders
    risks = refund_risk.predict_risk(
        orders, test_start, test_end, within_days, settings
    )
    return Output(spark, out_dir).publish(
        refund_risks=risks, refund_risk_quality=refund_risk.evaluate_holdout(risks)
    )


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.date = dt.date(2026, 7, 1),
    horizon_days: int = 28,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast daily orders per channel from `cutoff`, with the recent average and actuals."""
    orders = Books(spark, data_dir, settings).orders
    return order_forecast.forecast_orders(orders, cutoff, horizon_days)
