"""Output directory and storage layout for published tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.functions.columns import select_report_columns
from profitloom.session import run_concurrently
from profitloom.sinks.bucketed import BucketedTable
from profitloom.sinks.scratch import scratch_path
from profitloom.sinks.tables import KeyedTable, Table
from profitloom.sinks.tally import Tally

# Layouts are defined here because several jobs publish the same report. These reports are stored
# by date for efficient date range reads, with the given sort order within each date.
DATED_REPORTS = {
    "daily_pnl": ["channel", "shop_page"],
    "product_pnl": ["channel", "-revenue"],
    "fee_mix": [],
    "order_profit": [],
}

# These reports are stored in display order.
_REVENUE_DESC_ORDER = ["-gross_revenue", "channel", "shop_page"]
SORTED_REPORTS = {
    "channel_pnl": _REVENUE_DESC_ORDER,
    "recent_channel_report": _REVENUE_DESC_ORDER,
    "ad_report_daily": ["shop_page", "date"],
    "ad_spend_daily": ["date"],
}

# Sort order for JSON pages. Rounding stops precision noise in allocations from breaking ties.
DISPLAY_SORT_ORDERS = {
    "channel_pnl": ["-bround(gross_revenue, 4)", "channel", "shop_page"],
    "daily_pnl": ["date", "channel", "shop_page"],
    "product_pnl": [
        "date",
        "channel",
        "-bround(round(revenue, 8), 4)",
        "shop_page",
        "product",
        "sku",
    ],
    "fee_mix": ["date", "channel", "shop_page", "fee_name"],
    "ad_report_daily": ["shop_page", "date"],
    "ad_spend_daily_channel": ["date", "channel"],
}


def sort_for_display(name: str, df: DataFrame) -> DataFrame:
    """Select the report columns, sorting by the report's display order if one is defined."""
    sort_exprs = DISPLAY_SORT_ORDERS.get(name)
    return select_report_columns(
        df.orderBy(*map(F.expr, sort_exprs)) if sort_exprs else df
    )


class Output:
    """Named tables under `out_dir`, defaulting to a scratch path removed by application exit."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        tally: Tally | None = None,
    ) -> None:
        self.spark = spark
        self.tally = tally
        self.root = str(out_dir).rstrip("/") if out_dir else scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_folder(self, name: str, run_at: dt.datetime) -> str:
        """Return a unique directory path for one run's files."""
        return self.path(f"{name}/{run_at:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}")

    def table(self, name: str, *, by_date: bool = False) -> Table:
        return Table(self.spark, self.path(name), by_date=by_date, tally=self.tally)

    def keyed(self, name: str, keys: Sequence[str], **table_options) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), keys, tally=self.tally, **table_options
        )

    def bucketed(self, name: str, keys: Sequence[str]) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name), keys, tally=self.tally)

    def publish(self, **reports: DataFrame) -> DataFrame:
        """Overwrite one table per keyword argument concurrently and return the first as stored."""
        return run_concurrently(
            self.spark, *(partial(self._publish, *r) for r in reports.items())
        )[0]

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        df = select_report_columns(df)
        if name in DATED_REPORTS:
            return self.table(name, by_date=True).replace(df, DATED_REPORTS[name])
        if name in SORTED_REPORTS:
            df = df.orderBy(*map(F.expr, SORTED_REPORTS[name]))
        return self.table(name).replace(df)
