"""Daily profit as sums of signed ledger entries, so that it can be updated incrementally.

Every order, daily social ad record and daily marketplace record posts entries to accounts. When
a record changes, its old entries are reversed and its new ones posted, so unchanged amounts cancel
out. Amounts are decimals, which makes the reversals exact.

An account is keyed by date and shop, plus two more columns. Spend shared among a channel's pages
is posted without a shop, and all accounts for that channel and date form one `pool`, whose profit
rows depend only on that pool; for other channels the pool is the shop. An oversized cost is a
double and cannot be reversed exactly, so `cogs_excess` is part of the key instead of being summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, totals
from profitloom.functions.numbers import AMOUNT_TYPE, amount
from profitloom.functions.text import is_in
from profitloom.operators import allocation, costs, fees, pnl
from profitloom.operators.marketplace_ads import cost_with_vat_sql
from profitloom.operators.orders import PROFIT_COLUMNS, SHOP_KEY, SHOP_DAY_KEY
from profitloom.operators.social_ads import CHANNELS
from profitloom.settings import Settings

POOL_KEY = ["date", "channel", "pool"]
ACCOUNT_KEY = [*POOL_KEY, "shop_page", "cogs_excess"]

_COUNTS = ["bookings", "orders"]
_AMOUNTS = [
    "gross_revenue",
    "total_fee",
    "revenue_recorded",
    "cogs",
    "social",
    "marketplace",
]

ENTRY_SCHEMA = ", ".join(
    [
        "date date, channel string, shop_page string, cogs_excess double",
        *(f"{name} bigint" for name in _COUNTS),
        *(f"{name} {AMOUNT_TYPE}" for name in _AMOUNTS),
    ]
)
IS_NOT_ZERO = " OR ".join(f"{name} != 0" for name in (*_COUNTS, *_AMOUNTS))


def with_fees_and_cogs(
    orders: DataFrame, fee_totals: DataFrame, variant_costs: DataFrame
) -> DataFrame:
    """Join enriched orders with the fees and cost of goods needed to build their entries.

    Both lookups use narrow projections, so that full order rows are shuffled only once.
    """
    orders = orders.select("seq", *PROFIT_COLUMNS)
    order_fees = fees.join_order_fees(
        orders.select("order_id", *fees.JOIN_FIELDS), fee_totals
    ).selectExpr("order_id", f"{amount('total_fee')} AS total_fee", "has_fee_data")
    order_cogs = costs.order_cogs(orders, variant_costs).select(
        "order_id", "cogs", "cogs_excess"
    )
    return orders.join(order_fees, "order_id").join(order_cogs, "order_id")


def order_entries(priced: DataFrame) -> DataFrame:
    """Build entries: each sale with its fee and cost on the order date, each refund on its own date."""
    events = priced.filter("channel IS NOT NULL").selectExpr(
        "*", "explode(array_prepend(refund_events, NULL)) AS refund"
    )
    sale_exprs = {name: name for name in ("total_fee", "cogs", "cogs_excess")}
    sale_exprs |= {
        "orders": "1",
        "revenue_recorded": fees.settled_revenue_sql("before_refund"),
    }
    return events.selectExpr(
        "coalesce(refund.refund_date, date) AS date",
        *SHOP_KEY,
        "1 AS bookings",
        "coalesce(-refund.amount, before_refund) AS gross_revenue",
        *(
            f"IF(refund IS NULL, {expr}, NULL) AS {name}"
            for name, expr in sale_exprs.items()
        ),
    )


def social_entries(ad_days: DataFrame, settings: Settings) -> DataFrame:
    page_sql = allocation.pinned_page_sql(settings.pinned_pages)
    return ad_days.selectExpr(
        "date", "channel", f"{page_sql} AS shop_page", "spend AS social"
    )


def marketplace_entries(days: DataFrame, settings: Settings) -> DataFrame:
    return days.selectExpr(
        *SHOP_DAY_KEY,
        f"{cost_with_vat_sql('spend_before_vat', settings)} AS marketplace",
    )


def reverse_entries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *(
            f"-{name} AS {name}" if name in (*_COUNTS, *_AMOUNTS) else name
            for name in entries.columns
        )
    )


def balances(entry_dfs: Sequence[DataFrame], settings: Settings) -> DataFrame:
    """Sum entries or prior balances by account. Together the inputs must cover `ENTRY_SCHEMA`."""
    all_entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
    ).drop("pool")
    has_shared_spend = is_in(
        "channel", sorted(set(CHANNELS) - set(settings.pinned_pages))
    )
    pooled_entries = all_entries.selectExpr(
        "*", f"IF({has_shared_spend}, NULL, shop_page) AS pool"
    )
    return pooled_entries.groupBy(*ACCOUNT_KEY).agg(
        *alias_expressions(**{name: f"coalesce(sum({name}), 0)" for name in _COUNTS}),
        *totals(*_AMOUNTS),
    )


def profit_rows(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Compute daily profit rows. `accounts` must contain complete pools."""
    sales = (
        accounts.filter("bookings > 0")
        .groupBy(*SHOP_DAY_KEY)
        .agg(
            *alias_expressions(
                orders="sum(orders)", cogs_excess="sum(cogs_excess * orders)"
            ),
            *totals("gross_revenue", "total_fee", "revenue_recorded", "cogs"),
        )
    )
    social_spend = accounts.selectExpr("date", "channel", "bround(social, 2) AS spend")
    direct_spend = accounts.selectExpr(*SHOP_DAY_KEY, "marketplace AS spend")
    allocated_spend = allocation.allocate(
        sales, social_spend, direct_spend, settings.pinned_pages
    )
    return pnl.summed(SHOP_DAY_KEY, sales, allocated_spend)


def profit_keys(accounts: DataFrame) -> DataFrame:
    """Return the keys of all profit rows that these accounts produce or previously produced."""
    return accounts.selectExpr(
        "date", "channel", "coalesce(shop_page, '') AS shop_page"
    )
