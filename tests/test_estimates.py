"""Tests comparing approximations with exact results and predictions with held-out periods."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from profitloom.operators.sketches import estimate_fee_key_overlap
from profitloom.plans.estimates import predictions, sketches
from profitloom.sinks.output import Output
from tests.builders import make_expense_row, order, refund
from tests.support import parse_iso_date, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def large(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def placed_orders(large) -> list[dict]:
    orders = fetch_sql_rows(large, "current_orders")
    return [row for row in orders if row["date"] and row["channel"] is not None]


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, large, placed_orders
):
    groups = defaultdict(list)
    for row in placed_orders:
        groups[row["channel"], row["date"].replace(day=1)].append(
            float(row["before_refund"])
        )
    estimates = sketches.approx_order_value_quantiles(spark, large).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row.channel, row.month])
        assert row.orders == len(values)
        tolerance = 0.002 * len(values) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_distinct_variant_count_is_within_five_percent(
    spark, large, placed_orders
):
    groups = defaultdict(list)
    for row in placed_orders:
        variants = [
            item["variant_id"]
            for item in row["line_items"] or []
            if item and item["variant_id"]
        ]
        for period in (f"{row['date']:%Y-%m}", "all"):
            for shop in (row["shop_page"], None):
                groups[period, row["channel"], shop] += variants
    estimates = sketches.approx_assortment_sold(spark, large).collect()
    assert len(estimates) == sum(map(bool, groups.values()))
    for row in estimates:
        variants = groups[row.period, row.channel, row.shop_page]
        assert row.line_count == len(variants)
        assert row.variants == pytest.approx(len(set(variants)), rel=0.05)


def test_key_overlap_estimate_is_close_to_exact_counts(spark, large):
    exact_by_field = {
        row["join_field"]: row for row in fetch_sql_rows(large, "fee_match_rate")
    }
    order_key_counts = Counter(
        field
        for field, _ in {
            tuple(row.values())[1:] for row in fetch_sql_rows(large, "order_keys")
        }
    )
    estimates = sorted(sketches.approx_fee_key_overlap(spark, large).collect())
    assert [row.join_field for row in estimates] == ["name", "order_number"]
    for row in estimates:
        assert row.order_keys == pytest.approx(
            order_key_counts[row.join_field], rel=0.03
        )
        assert row.ledger_keys == pytest.approx(
            exact_by_field[row.join_field]["ledger_keys"], rel=0.03
        )
        assert row.matched_keys == pytest.approx(
            exact_by_field[row.join_field]["matched"], rel=0.03
        )


@pytest.mark.parametrize("order_keys, ledger_keys", [(400_000, 20), (400_000, 300_000)])
def test_key_overlap_estimate_is_accurate_across_cardinalities(
    spark, order_keys, ledger_keys
):
    orders_df = spark.range(order_keys).selectExpr(
        "string(id) AS name", "'' AS order_number"
    )
    overlap = ledger_keys // 2
    ledger_df = spark.range(-overlap, overlap).selectExpr(
        "'name' AS join_field", "string(id) AS join_key"
    )
    by_name, by_number = sorted(
        estimate_fee_key_overlap(orders_df, ledger_df).collect()
    )
    assert by_name.matched_keys == pytest.approx(overlap, abs=0.02 * ledger_keys)
    assert tuple(by_number) == ("order_number", 0, 0, 0)


def test_fee_model_outperforms_flat_rate_baseline(spark, large, out_dir):
    predicted = collect_sorted_rows(predictions.order_fee_model(spark, large, out_dir))
    metrics = Output(spark, out_dir).table("order_fee_errors").read().first()
    abs_errors = [
        abs(actual - fee) for _, split, _, actual, fee in predicted if split == "test"
    ]
    assert metrics.test_orders == len(abs_errors) >= 200
    assert metrics.model_error == pytest.approx(sum(abs_errors) / len(abs_errors))
    assert metrics.model_error <= 0.7 * metrics.flat_rate_error
    assert collect_sorted_rows(predictions.order_fee_model(spark, large)) == predicted


def test_fee_model_is_fitted_only_on_training_orders(spark, folder):
    july = {"created_on": "2026-07-02"}
    folder.add(
        "order_feed",
        order(8, 1000, **july),
        order(9, 1000, source_name="lazada", **july),
    )
    folder.add("expense_rows", make_expense_row("M8", 999))
    assert collect_sorted_rows(
        predictions.order_fee_model(spark, folder.path), "predicted_fee"
    ) == [(0,), (0,)]
    folder.add("order_feed", order(1, 100), order(2, 300))
    folder.add("expense_rows", make_expense_row("M1", 15), make_expense_row("M2", 35))
    assert collect_sorted_rows(predictions.order_fee_model(spark, folder.path)) == [
        (8, "test", "shopee", 999, pytest.approx(105)),
        (9, "unsettled", "lazada", None, 125),
    ]


def test_refund_risk_meets_auc_and_calibration_thresholds(spark, large, out_dir):
    risks = collect_sorted_rows(predictions.refund_risk_model(spark, large, out_dir))
    assert all(
        0 <= risk <= 1 and (refunded is None) == (split == "open")
        for _, split, refunded, risk in risks
    )
    negatives = sorted(risk for *_, refunded, risk in risks if refunded is False)
    positives = [risk for *_, refunded, risk in risks if refunded]
    mann_whitney_u = (
        sum(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    metrics = Output(spark, out_dir).table("refund_risk_quality").read().first()
    assert metrics.roc_auc == pytest.approx(
        mann_whitney_u / len(negatives) / len(positives), abs=1e-3
    )
    assert metrics.roc_auc >= 0.65
    assert metrics.mean_risk == pytest.approx(metrics.refunded_share, abs=0.03)
    assert collect_sorted_rows(predictions.refund_risk_model(spark, large)) == risks


def test_refund_risk_handles_minimal_training_data(spark, folder):
    folder.add(
        "order_feed", order(1, "N/A", created_on="2026-06-01 or so", source_name="new")
    )
    assert collect_sorted_rows(predictions.refund_risk_model(spark, folder.path)) == [
        (1, "test", False, 0)
    ]
    may = {"created_on": "2026-05-01"}
    folder.add("order_feed", order(2, -5, **may), order(3, refunds=[refund(5)], **may))
    assert 0 < predictions.refund_risk_model(spark, folder.path).first().risk < 1


def test_forecast_outperforms_trailing_average_baseline(spark, large, placed_orders):
    counts = Counter((row["channel"], row["date"]) for row in placed_orders)
    baseline_dates = [
        parse_iso_date("2026-07-01") - dt.timedelta(days) for days in range(1, 29)
    ]
    forecasts = predictions.daily_orders_forecast(spark, large).collect()
    assert len(forecasts) == 28 * len({channel for channel, _ in counts})
    for row in forecasts:
        assert row.actual_orders == counts[row.channel, row.date]
        assert (
            row.baseline_orders
            == sum(counts[row.channel, date] for date in baseline_dates) / 28
        )
    forecast_error = sum(
        abs(row.forecast_orders - row.actual_orders) for row in forecasts
    )
    assert forecast_error <= 0.85 * sum(
        abs(row.baseline_orders - row.actual_orders) for row in forecasts
    )


def test_forecast_ignores_orders_on_or_after_cutoff(spark, folder):
    def run_forecast():
        return collect_sorted_rows(
            predictions.daily_orders_forecast(spark, folder.path),
            "channel",
            "date",
            "forecast_orders",
        )

    folder.add(
        "order_feed", order(1), order(2, created_on="1999-01-01", source_name="pos")
    )
    initial_forecast = run_forecast()
    assert len(initial_forecast) == 56 and all(
        orders >= 0 for *_, orders in initial_forecast
    )
    folder.add(
        "order_feed",
        *(
            order(n, created_on="2026-07-01", source_name=c)
            for n, c in ((3, "shopee"), (4, "web"))
        ),
    )
    assert run_forecast() == initial_forecast


def test_order_400_days_before_cutoff_affects_forecast(spark, folder):
    def run_forecast():
        return collect_sorted_rows(
            predictions.daily_orders_forecast(spark, folder.path), "forecast_orders"
        )

    folder.add("order_feed", order(0, created_on="2025-01-01"))
    folder.add(
        "order_feed", *(order(n, created_on=f"2026-06-{n:02}") for n in range(1, 31))
    )
    initial_forecast = run_forecast()
    folder.add("order_feed", order(99, created_on="2025-05-27"))
    assert run_forecast() != initial_forecast


def test_refund_risk_is_estimated_per_channel(spark, folder):
    def make_channel_order(channel, index):
        refunded = channel == 33 or channel < 33 and index < 4
        return order(
            100 * channel + index,
            source_name=f"channel {channel}",
            created_on="2026-05-01" if index else "2026-06-01",
            refunds=[refund(5)] * refunded,
        )

    folder.add(
        "order_feed",
        *(make_channel_order(c, n) for c in range(1, 35) for n in range(21 - c // 33)),
    )
    risks = dict(
        collect_sorted_rows(
            predictions.refund_risk_model(spark, folder.path), "order_id", "risk"
        )
    )
    assert risks[3300] > 0.7 > 0.25 > risks[100] > 2 * risks[3400]
