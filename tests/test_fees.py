"""Tests for the expense ledger and its join to orders."""

from profitloom.plans.fees import ledger, matching
from profitloom.sinks.output import Output
from tests.builders import make_expense_row, order
from tests.support import collect_sorted_rows


def test_audit_accounts_for_every_expense_row(spark, folder, out_dir):
    folder.add(
        "expense_rows",
        make_expense_row(" M1 ", 20),
        make_expense_row("M1", "2e1", "lazada"),
        make_expense_row("M1", 20, fee_name="Commission "),
        make_expense_row(None, 1),
        make_expense_row("X", 2, "Shopee"),
        make_expense_row("X", 3, "pos", reference="SON"),
        make_expense_row("X", 4, "pos", reference="SON007", fee_name=None),
    )
    assert collect_sorted_rows(ledger.fees_by_key(spark, folder.path, out_dir)) == [
        ("name", "M1", "shopee", 2, 40),
        ("order_number", "007", "pos", 1, 4),
    ]
    output = Output(spark, out_dir)
    assert collect_sorted_rows(output.table("expense_file_audit").read()) == [
        ("export", 7, 1, 1, 1, 1, 3, 44)
    ]
    fees_by_type_df = output.table("fees_by_key_and_type").read()
    assert collect_sorted_rows(fees_by_type_df, "fee_name", "amount") == [
        ("Commission", 40),
        ("Khác", 4),
    ]


def test_fees_sum_across_join_keys_and_zero_counts_as_fee_data(spark, folder):
    folder.add("order_feed", order(1), order(2, name="M1"), order(3), order(4, name=""))
    folder.add(
        "expense_rows",
        make_expense_row("M1", 20),
        make_expense_row("X", 5, "web", reference="SON1001"),
        make_expense_row("M3", 0),
        make_expense_row(" ", 9),
    )
    fees_df = matching.order_fees(spark, folder.path)
    assert collect_sorted_rows(fees_df, "order_id", "total_fee", "has_fee_data") == [
        (1, 25, True),
        (2, 20, True),
        (3, 0, True),
        (4, 0, False),
    ]
    exceptions_df = matching.fee_key_exceptions(spark, folder.path)
    assert collect_sorted_rows(
        exceptions_df, "join_key", "problem", "misstated_fee"
    ) == [
        ("", "orphan", -9),
        ("M1", "shared", 20),
    ]


def test_reports_match_rate_and_join_key_samples(spark, small_shop, out_dir):
    small_shop.add("expense_rows", make_expense_row("M9", 1))
    rates_df = matching.fee_match_rate(spark, small_shop.path, out_dir)
    assert dict(collect_sorted_rows(rates_df, "join_field", "match_rate")) == {
        "all": 66.7,
        "name": 50,
        "order_number": 100,
    }
    samples_df = Output(spark, out_dir).table("join_key_samples").read()
    assert [value for *_, value in collect_sorted_rows(samples_df)] == [
        "1003",
        "M1",
        "M9",
        "M1",
        "M2",
        "M3",
    ]


def test_fee_rate_uses_30_day_lookback_window(spark, folder):
    dates = ["2026-06-01", "2026-06-30", "2026-07-01"]
    folder.add(
        "order_feed", *(order(n, 200, created_on=date) for n, date in enumerate(dates))
    )
    folder.add("expense_rows", make_expense_row("M0", 20))
    estimates = (
        matching.fee_estimate_unsettled(spark, folder.path).orderBy("date").collect()
    )
    assert [(row.fee_rate, row.estimated_fee) for row in estimates] == [
        (0.1, 0),
        (0.1, 20),
        (None, 0),
    ]
