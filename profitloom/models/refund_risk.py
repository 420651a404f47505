"""Predict the probability of a near-term refund from features available at order time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.functions.dates import parse_business_timestamp, date_literal
from profitloom.operators.keyed import join_dimension
from profitloom.operators.refunds import events_within_days_sql
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.scratch import materialize

PRIOR_ORDERS = 10
"""Strength of the shrinkage towards zero effect. Its influence falls as the training set grows."""

_DAY_PARTS = 8


def order_feature_exprs(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Return SQL for the model features, binned so that similar orders can be aggregated."""
    discount_share = "coalesce(try_divide(double(discount), double(item_revenue)), 0)"
    hour = (
        f"hour({parse_business_timestamp('created_on', settings.utc_offset_minutes)})"
    )
    return {
        "discount_share": f"rint(least(greatest({discount_share}, 0), 1) * 20) / 20",
        "log_value": "rint(log1p(greatest(before_refund, 0)) * 2) / 2",
        "log_lines": "rint(log1p(coalesce(array_size(variant_ids), 0)) * 2) / 2",
        "day_part": f"{hour} div {24 // _DAY_PARTS}",
    }


def channel_effects(training: DataFrame) -> DataFrame:
    """Return each channel's refund log-odds relative to all orders, shrunk for small channels."""
    counts = training.groupBy("channel").agg(
        *alias_expressions(orders="count(*)", hits="count_if(refunded)")
    )
    base_rate = training.selectExpr(
        "(count_if(refunded) + 1) / (count(*) + 2)"
    ).scalar()
    channel_odds = f"(hits + {PRIOR_ORDERS} * usual) / (orders - hits + {PRIOR_ORDERS} * (1 - usual))"
    return counts.withColumn("usual", base_rate).selectExpr(
        "channel",
        f"round(ln({channel_odds}) - ln(usual / (1 - usual)), 2) AS channel_effect",
    )


def fit(training: DataFrame) -> str:
    """Fit a logistic regression and return SQL for an order's refund probability.

    The optimiser makes many passes over its input, so orders are pre-aggregated into one weighted
    row per combination of features and label.
    """
    grouped = training.groupBy("channel_effect", *order_feature_exprs(), "refunded")
    group_counts = materialize(grouped.agg(*alias_expressions(orders="count(*)")))
    num_orders, num_refunded = group_counts.selectExpr(
        "sum(orders)", "sum(IF(refunded, orders, 0))"
    ).first()
    if not num_refunded or num_refunded == num_orders:
        return "1D" if num_refunded else "0D"
    features = [
        "channel_effect",
        "discount_share",
        "log_value",
        "log_lines",
        *(f"double(day_part <=> {part})" for part in range(_DAY_PARTS)),
    ]
    weighted_samples = group_counts.select(
        array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features"),
        *alias_expressions(label="double(refunded)", weight="double(orders)"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=PRIOR_ORDERS / num_orders, tol=1e-5
    )
    model = estimator.fit(weighted_samples)
    # Round to hide floating-point noise caused by task completion order.
    terms = [
        f"{coefficient:.4f}D * {feature}"
        for coefficient, feature in zip(model.coefficients.toArray(), features)
    ]
    return f"1 / (1 + exp(-({model.intercept:.4f}D + {' + '.join(terms)})))"


def predict_risk(
    orders: DataFrame,
    test_start: dt.date,
    test_end: dt.date,
    within_days: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on orders before `test_start` and score orders from that date onwards.

    Orders through `test_end` are in the "test" split and include their label. Later ones are "open".
    """
    order_features = materialize(
        orders.filter("date IS NOT NULL AND channel IS NOT NULL").selectExpr(
            "order_id",
            f"""CASE WHEN date < {date_literal(test_start)} THEN 'train'
                WHEN date <= {date_literal(test_end)} THEN 'test' ELSE 'open' END AS split""",
            f"size({events_within_days_sql(int(within_days))}) > 0 AS refunded",
            "channel",
            *(
                f"{expr} AS {name}"
                for name, expr in order_feature_exprs(settings).items()
            ),
        )
    )
    effects = channel_effects(order_features.filter("split = 'train'"))
    order_features = join_dimension(order_features, effects, "channel").fillna(
        0, ["channel_effect"]
    )
    risk_expr = fit(order_features.filter("split = 'train'"))
    return order_features.filter("split != 'train'").selectExpr(
        "order_id",
        "split",
        "IF(split = 'test', refunded, NULL) AS refunded",
        f"{risk_expr} AS risk",
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row of ROC AUC and calibration metrics for the test set.

    Risk scores are binned in steps of 0.0001, so the running sum covers at most 10,001 rows.
    """
    risk_bins = (
        predictions.filter("split = 'test'")
        .groupBy(*alias_expressions(step="rint(risk * 10000)"))
        .agg(
            *alias_expressions(
                hits="count_if(refunded)",
                misses="count_if(NOT refunded)",
                risk="sum(risk)",
            )
        )
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(step, hits, misses))), struct(0D AS below, 0D AS pairs),
        (seen, at) -> struct(
            seen.below + at.misses AS below,
            seen.pairs + at.hits * (seen.below + at.misses / 2) AS pairs)
    ).pairs"""
    return risk_bins.selectExpr(
        "coalesce(sum(hits + misses), 0) AS test_orders",
        f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses)) AS roc_auc",
        "sum(risk) / sum(hits + misses) AS mean_risk",
        "sum(hits) / sum(hits + misses) AS refunded_share",
    )
