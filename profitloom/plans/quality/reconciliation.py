"""Reconcile computed revenue against the store's own report (the control report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import reconciliation as recon
from profitloom.operators.orders import profile_statuses
from profitloom.operators.refunds import refund_events
from profitloom.plans.books import Books
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize

WORST_DAYS = 3
ORDERS_PER_DAY = 150
REFUND_SAMPLES = 15

_ORDER_COLUMNS = [
    "order_id",
    "first_seq",
    "name",
    "order_number",
    "created_on",
    "cancelled_on",
    "status",
    "financial_status",
    "total_line_items_price",
    "total_discounts",
    "refunds",
    "date",
    "refund_events",
    "before_refund",
    *recon.REVENUE_COMPONENTS,
]


def recon_order_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score ten daily order counting rules against the control report."""
    return Books(spark, data_dir, settings).order_count_scores.drop("hypothesis")


def recon_refund_formulas(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score six refund formulas against the control report's daily refunds."""
    return select_report_columns(
        Books(spark, data_dir, settings).refund_formula_scores.drop("hypothesis")
    )


def recon_refund_dating(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score refund attribution by order date and by refund date against the control report."""
    return select_report_columns(
        Books(spark, data_dir, settings).refund_dating_scores.drop("hypothesis")
    )


def recon_daily_net(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare computed daily sales, refunds and net revenue with the control report."""
    return select_report_columns(Books(spark, data_dir, settings).net_days)


def recon_daily_components(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily revenue components under the legacy and best-fitting counting rules."""
    books = Books(spark, data_dir, settings).keeping("counted_days")
    return select_report_columns(
        recon.daily_components(books.counted_days, books.control_days)
    )


def recon_worst_days(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = WORST_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the days on which net revenue differs most from the control report."""
    return select_report_columns(
        recon.find_worst_days(Books(spark, data_dir, settings).net_days, count)
    )


def worst_day_drilldown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the first orders of the three days that differ most from the control report.

    Publishes `worst_day_drilldown` and those orders' refunds in `worst_day_refund_events`.
    """
    return _publish_drilldown(Books(spark, data_dir, settings), Output(spark, out_dir))


def refund_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the first refunded orders of the control period for inspection.

    Publishes `refund_samples` and their raw refunds in `refund_samples_raw`.
    """
    return _publish_samples(Books(spark, data_dir, settings), Output(spark, out_dir))


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the counting, refund and dating rules closest to the control report, with residuals.

    Publishes `revenue_reconciliation` and its supporting data: the three score tables, both daily
    comparisons, the status profile, refund samples and the worst days. Discrepancies are reported
    but never fail the run.
    """
    books, out = Books(spark, data_dir, settings), Output(spark, out_dir)
    orders_df = materialize(books.orders_with_first_seq.selectExpr(*_ORDER_COLUMNS))
    books = books.using(orders=orders_df, orders_with_first_seq=orders_df).keeping(
        "counted_days", "refund_formula_scores", "refund_dating_scores", "net_days"
    )
    return run_concurrently(
        spark,
        lambda: out.publish(
            revenue_reconciliation=books.verdicts,
            recon_order_counts=books.order_count_scores.drop("hypothesis"),
            recon_refund_formulas=books.refund_formula_scores.drop("hypothesis"),
            recon_refund_dating=books.refund_dating_scores.drop("hypothesis"),
            recon_daily_net=books.net_days,
            recon_daily_components=recon.daily_components(
                books.counted_days, books.control_days
            ),
            order_status_profile=profile_statuses(orders_df),
        ),
        lambda: _publish_drilldown(books, out),
        lambda: _publish_samples(books, out),
    )[0]


def _publish_drilldown(books: Books, out: Output) -> DataFrame:
    worst_days_df = recon.find_worst_days(books.net_days, WORST_DAYS)
    orders_df = books.orders_with_first_seq.selectExpr(*_ORDER_COLUMNS)
    samples_df = materialize(
        recon.sample_orders_per_day(orders_df, worst_days_df, ORDERS_PER_DAY)
    )
    return out.publish(
        worst_day_drilldown=recon.build_drilldown(samples_df),
        worst_day_refund_events=refund_events(samples_df),
    )


def _publish_samples(books: Books, out: Output) -> DataFrame:
    samples_df = materialize(
        recon.refund_samples(
            books.orders_with_first_seq, books.control_days, REFUND_SAMPLES
        )
    )
    return out.publish(
        refund_samples=samples_df.drop("refunds"),
        refund_samples_raw=samples_df.selectExpr("position", "order_id", "refunds"),
    )
