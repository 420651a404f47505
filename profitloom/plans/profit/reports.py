"""Profit and loss by day, shop, product and order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.functions.dates import date_literal
from profitloom.operators import costs, fees, pnl
from profitloom.operators.orders import SHOP_DAY_KEY, filter_recent
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output

AS_OF = dt.date(2026, 7, 31)

_DAILY_PARTS = ("daily_sales", "social_days", "marketplace_days")


def daily_pnl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute profit per day, channel and shop after discounts, refunds, fees, COGS and ad spend.

    Publishes `daily_pnl` and its fee breakdown in `fee_mix`, both readable by date range.
    """
    return publish_daily_pnl(Books(spark, data_dir, settings), Output(spark, out_dir))


def publish_daily_pnl(books: Books, out: Output) -> DataFrame:
    books = books.ready_for_profit(*_DAILY_PARTS)
    return out.publish(daily_pnl=books.daily_pnl, fee_mix=books.daily_fee_mix)


def publish_all_profit(books: Books, out: Output) -> DataFrame:
    """Publish the daily, lifetime and product P&L and the fee mix. Return the daily P&L."""
    books = books.ready_for_all_reports()
    return out.publish(
        daily_pnl=books.daily_pnl,
        channel_pnl=books.lifetime_pnl,
        product_pnl=books.product_pnl,
        fee_mix=books.daily_fee_mix,
    )


def channel_pnl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute lifetime profit per channel and shop.

    Publishes `channel_pnl`, by revenue descending, and its fee breakdown in `channel_fee_mix`.
    """
    books = Books(spark, data_dir, settings).ready_for_profit(
        "lifetime_sales", "social_totals", "marketplace_totals"
    )
    return Output(spark, out_dir).publish(
        channel_pnl=books.lifetime_pnl, channel_fee_mix=books.lifetime_fee_mix
    )


def product_pnl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily sales and margin per product, rebuilding bundles from their component lines.

    Publishes `product_pnl`, readable by date range.
    """
    product_pnl_df = Books(spark, data_dir, settings).ready_for_products().product_pnl
    return Output(spark, out_dir).publish(product_pnl=product_pnl_df)


def product_margin_bridge(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each day's product margin to its profit, breaking down the variance by cause.

    The two gaps are order totals and costs not attributed to any product row. The other causes are
    the discounts, refunds, fees and ad spend that the product report excludes.
    """
    books = Books(spark, data_dir, settings).ready_for_all_reports()
    input_dfs = books.daily_pnl, books.daily_sales, books.orders, books.product_pnl
    return select_report_columns(pnl.margin_bridge(*input_dfs))


def order_profit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each order's revenue, fees, COGS and margin before ad spend.

    Publishes `order_profit`, readable by date range.
    """
    order_columns = [
        "order_id",
        *SHOP_DAY_KEY,
        "net_revenue",
        "total_fee",
        "has_fee_data",
    ]
    books = Books(spark, data_dir, settings).keeping(
        "variant_costs", orders_with_fees=[*order_columns, "variant_ids", "quantities"]
    )
    orders_df = books.orders_with_fees
    cogs_df = costs.order_cogs(orders_df, books.variant_costs)
    margins_df = pnl.order_margins(orders_df.join(cogs_df, "order_id"))
    return Output(spark, out_dir).publish(order_profit=margins_df)


def recent_channel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: dt.date = AS_OF,
    days: int | None = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute margin before social ad spend per shop, for orders since `days` before `as_of`.

    `days=None` covers all history. Publishes `recent_channel_report`, by revenue descending.
    """
    books = Books(spark, data_dir, settings)
    ad_days_df = filter_recent(books.ad_days, as_of, days)
    if days is not None:
        ad_days_df = ad_days_df.filter(f"date <= {date_literal(as_of)}")
    recent_orders_df = filter_recent(books.orders, as_of, days).selectExpr(
        *books.current_orders.columns
    )
    books = books.using(current_orders=recent_orders_df).ready_for_profit(
        "lifetime_sales"
    )
    input_dfs = books.lifetime_sales, books.booked_fees, books.daily_costs
    report_df = pnl.pnl_before_ads(*input_dfs, ad_days_df)
    return Output(spark, out_dir).publish(recent_channel_report=report_df)


def pnl_period_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = AS_OF,
    trailing_days: Sequence[int] = (7, 30),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll up profit by month, year and trailing window, at shop, channel and business level."""
    books = Books(spark, data_dir, settings).ready_for_profit(*_DAILY_PARTS)
    return select_report_columns(
        pnl.period_rollup(books.daily_pnl, as_of, trailing_days)
    )


def monthly_operating_profit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly profit after overheads, counting every ledger charge exactly once.

    The daily report omits fees with no matching order and repeats a fee for every order that
    shares its join key. Both are corrected here, in the month in which the charge was booked.
    """
    books = Books(spark, data_dir, settings).ready_for_profit("charges", *_DAILY_PARTS)
    corrections_df = fees.monthly_corrections(books.charges, books.orders, settings)
    return select_report_columns(pnl.operating_profit(books.daily_pnl, corrections_df))


def top_products_by_shop(
    spark: SparkSession, data_dir: str, *, size: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most profitable products and bundles per shop and month."""
    product_pnl_df = Books(spark, data_dir, settings).ready_for_products().product_pnl
    return select_report_columns(pnl.top_products(product_pnl_df, size))
