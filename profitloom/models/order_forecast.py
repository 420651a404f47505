"""Forecast daily order counts per channel.

    forecast = growth trend x channel level x channel seasonality for the day type

The day types are the seven days of the week and the marketplaces' monthly sale, when day and
month are equal (6 June, 7 July). Trend and seasonality are estimated across all channels. Each
channel's seasonality is shrunk towards the pooled estimate, more strongly when it has few orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions
from profitloom.functions.dates import date_literal
from profitloom.operators.keyed import join_dimension
from profitloom.sinks.scratch import materialize

LEVEL_HALF_LIFE_DAYS = 42
SEASONALITY_HALF_LIFE_DAYS = 182
BASELINE_DAYS = 28

TREND_PRIOR_DAYS = 56
"""Days of history at which the estimated growth is shrunk by half."""

MIN_TREND = 0.05
"""Lower bound on a declining trend, as a fraction of the average level."""

SEASONALITY_PRIOR_ORDERS = 500
"""Orders a channel needs on a day type for its own seasonality to get half the weight."""

_LEVEL_WEIGHT, _PATTERN_WEIGHT = (
    f"IF(day < 0, pow(0.5, -day / {half_life_days}), 0)"
    for half_life_days in (LEVEL_HALF_LIFE_DAYS, SEASONALITY_HALF_LIFE_DAYS)
)
_DAY_TYPES = range(8)


def forecast_orders(orders: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Return forecast, recent average and actual orders per channel and day from `cutoff` onwards.

    All earlier orders contribute, weighted by recency. A channel's history only has rows for days
    with orders; zero-order days are accounted for by cumulative sums over a shared calendar.
    """
    cutoff_expr = date_literal(cutoff)
    daily_counts = materialize(
        orders.filter(
            f"channel IS NOT NULL AND datediff(date, {cutoff_expr}) < {horizon_days}"
        )
        .groupBy(
            "channel",
            *alias_expressions(
                day=f"datediff(date, {cutoff_expr})", kind=_day_type_sql("date")
            ),
        )
        .agg(*alias_expressions(orders="count(*)"))
    )
    calendar = materialize(
        _build_forecast_calendar(
            daily_counts.filter("day < 0"), cutoff_expr, horizon_days
        )
    )
    channel_stats = (
        daily_counts.filter("day < 0")
        .groupBy("channel")
        .agg(
            *alias_expressions(
                day="min(day)",
                recent=f"sum({_LEVEL_WEIGHT} * orders)",
                by_kind=_sums_by_day_type_sql("orders"),
                baseline_orders=f"sum(IF(day >= -{BASELINE_DAYS}, orders, 0)) / {BASELINE_DAYS}",
            )
        )
    )
    channel_days = join_dimension(channel_stats, calendar, "day").selectExpr(
        "* EXCEPT (day, date, kind, total)",
        "coalesce(try_divide(recent, all_recent), 0) AS share",
        f"explode(sequence(0, {horizon_days - 1})) AS day",
    )
    seasonality_expr = f"""(by_kind[kind] + {SEASONALITY_PRIOR_ORDERS})
        / (share * all_by_kind[kind] + {SEASONALITY_PRIOR_ORDERS})"""
    forecast_inputs = join_dimension(
        channel_days, calendar.select("day", "date", "kind", "total"), "day"
    )
    return forecast_inputs.join(
        daily_counts.drop("kind"), ["channel", "day"], "left"
    ).selectExpr(
        "channel",
        "date",
        "coalesce(orders, 0) AS actual_orders",
        "baseline_orders",
        f"round(share * total * {seasonality_expr}, 6) AS forecast_orders",
    )


def _build_forecast_calendar(
    daily_counts: DataFrame, cutoff_expr: str, horizon_days: int
) -> DataFrame:
    """Return each day's expected `total` across channels and its weighted sums from that day on.

    The total is the weighted mean for the day type, scaled by a linear trend. The window functions
    process only one row per calendar day, regardless of order volume.
    """
    days = daily_counts.selectExpr(
        f"explode(sequence(min(day), {horizon_days - 1})) AS day"
    )
    days = days.selectExpr(
        "day", f"date_add({cutoff_expr}, day) AS date", f"{_PATTERN_WEIGHT} AS weight"
    )
    actual_totals = daily_counts.groupBy("day").agg(
        *alias_expressions(known="sum(orders)")
    )
    days = (
        days.join(actual_totals, "day", "left")
        .fillna(0)
        .selectExpr("*", f"{_day_type_sql('date')} AS kind")
    )

    def weighted_mean_sql(value: str, window_spec: str = "") -> str:
        return f"try_divide(sum(weight * {value}) OVER ({window_spec}), sum(weight) OVER ({window_spec}))"

    seasonal_means = days.selectExpr(
        "*",
        f"coalesce({weighted_mean_sql('known', 'PARTITION BY kind')}, {weighted_mean_sql('known')}, 0) AS usual",
        f"day - {weighted_mean_sql('day')} AS offset",
    )
    # Shrink the slope with a ridge penalty: roughly the sum of squared offsets of
    # TREND_PRIOR_DAYS consecutive days.
    slope_expr = f"""sum(weight * offset * coalesce(try_divide(known, usual), 1)) OVER ()
        / (sum(weight * offset * offset) OVER () + {TREND_PRIOR_DAYS**3 / 12}D)"""
    expected_totals = seasonal_means.selectExpr(
        "*", f"usual * greatest(1 + offset * {slope_expr}, {MIN_TREND}) AS total"
    )
    over_clause = "OVER (ORDER BY day DESC)"
    return expected_totals.selectExpr(
        "day",
        "date",
        "kind",
        "total",
        f"sum({_LEVEL_WEIGHT} * total) {over_clause} AS all_recent",
        f"{_sums_by_day_type_sql('total', over_clause)} AS all_by_kind",
    )


def _day_type_sql(date: str) -> str:
    return f"IF(dayofmonth({date}) = month({date}), 0, dayofweek({date}))"


def _sums_by_day_type_sql(value: str, over_clause: str = "") -> str:
    sums = (
        f"sum(IF(kind = {day_type}, {_PATTERN_WEIGHT} * {value}, 0)) {over_clause}"
        for day_type in _DAY_TYPES
    )
    return f"array({', '.join(sums)})"
