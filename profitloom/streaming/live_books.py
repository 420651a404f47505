"""State tables for a streaming daily profit table, and the logic that applies a micro-batch.

Orders are stored with the fee and cost they were posted with, so their entries can be reversed
exactly. All tables are bucketed by key: a batch reads only the buckets for its orders, fee keys,
variants and accounts, and writes only what changes.

A batch applies its entries to the balances, then republishes, and commits its own rows last. If it
fails at any point, the retry derives the same entries for any uncommitted rows. Each account
records the ID of the last batch applied to it and skips that batch on retry.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from profitloom.functions.columns import select_report_columns
from profitloom.functions.numbers import AMOUNT_TYPE
from profitloom.functions.python_rows import create_local_dataframe
from profitloom.operators import postings
from profitloom.operators.fees import order_keys
from profitloom.operators.keyed import anti_join
from profitloom.operators.ledger import FEE_KEY
from profitloom.operators.orders import (
    PROFIT_COLUMNS,
    SHOP_DAY_KEY,
    explode_order_lines,
)
from profitloom.operators.postings import ACCOUNT_KEY, POOL_KEY
from profitloom.operators.social_ads import AD_DAY_KEY
from profitloom.session import run_concurrently
from profitloom.settings import Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize, materialize_observing
from profitloom.sinks.tables import UpsertDiff, KeyedTable

_FEES_SCHEMA = "join_field string, join_key string, total_fee decimal(28,4)"
_COSTS_SCHEMA = (
    f"variant_id bigint, sku string, unit_cost {AMOUNT_TYPE}, unit_cost_excess double"
)


class LiveLedger:
    """Maintains the profit table `name` incrementally from the `<prefix>_*` state tables."""

    def __init__(self, out: Output, name: str, prefix: str, settings: Settings) -> None:
        def get_bucketed_table(table: str, keys: list[str]) -> KeyedTable:
            return out.keyed(f"{prefix}_{table}", keys, bucket_by=keys)

        self.spark, self.settings = out.spark, settings
        self.orders = get_bucketed_table("orders", ["order_id"])
        self.ad_days = get_bucketed_table("ad_days", AD_DAY_KEY)
        self.marketplace_days = get_bucketed_table("marketplace_days", SHOP_DAY_KEY)
        self.fees = get_bucketed_table("fees", FEE_KEY)
        self.costs = get_bucketed_table("costs", ["variant_id"])
        self.balances = out.keyed(f"{prefix}_balances", ACCOUNT_KEY, bucket_by=POOL_KEY)
        self.published = out.keyed(name, SHOP_DAY_KEY, by_date=True)
        self._entries_of = {
            self.orders: postings.order_entries,
            self.ad_days: partial(postings.social_entries, settings=settings),
            self.marketplace_days: partial(
                postings.marketplace_entries, settings=settings
            ),
        }

    def priced(
        self, orders: DataFrame, cost_updates: DataFrame | None = None
    ) -> DataFrame:
        """Join fees and costs to `orders`. `cost_updates` overrides the stored costs.

        The initial load needs nearly all fees and costs, so it reads both tables without pruning.
        """
        is_incremental = self.orders.exists()

        def read_lookup(table: KeyedTable, keys: DataFrame, schema: str) -> DataFrame:
            if is_incremental and table.exists():
                return table.read_groups(keys)
            return table.read_or_empty(schema)

        fees, costs = run_concurrently(
            self.spark,
            partial(read_lookup, self.fees, order_keys(orders), _FEES_SCHEMA),
            partial(
                read_lookup,
                self.costs,
                explode_order_lines(orders).select("variant_id"),
                _COSTS_SCHEMA,
            ),
        )
        if cost_updates is not None:
            costs = anti_join(costs, cost_updates, ["variant_id"]).unionByName(
                cost_updates
            )
        return postings.with_fees_and_cogs(orders, fees, costs)

    def preview_orders(
        self,
        order_updates: DataFrame,
        stale_orders: DataFrame | None = None,
        cost_updates: DataFrame | None = None,
    ) -> UpsertDiff:
        """Return the diff from upserting enriched `order_updates` and repricing `stale_orders`."""
        diff = self.orders.preview(
            order_updates.select("seq", *PROFIT_COLUMNS), "seq DESC"
        )
        new, old = diff.new, diff.old
        if stale_orders is not None:
            to_reprice = materialize(stale_orders.join(new, "order_id", "left_anti"))
            new = new.unionByName(to_reprice)
            old = old.unionByName(to_reprice)
        new = materialize(self.priced(new, cost_updates))
        old = old if self.orders.exists() else new.limit(0)
        return replace(diff, new=new, old=old, commit=partial(self.orders.upsert, new))

    def post(self, batch_id: int, diffs: dict[KeyedTable, UpsertDiff]) -> None:
        """Apply order and ad spend diffs to the profit table, then commit them."""
        commits = [diff.commit for diff in diffs.values()]
        if not self.published.exists():
            run_concurrently(self.spark, *commits)
            self.republish()
            return
        entries = []
        for table, diff in diffs.items():
            to_entries = self._entries_of[table]
            entries += to_entries(diff.new), postings.reverse_entries(
                to_entries(diff.old)
            )
        deltas = self._summed(*entries).filter(postings.IS_NOT_ZERO)
        deltas, metrics = materialize_observing(deltas, accounts="count(*)")
        if metrics.accounts:
            self._add(batch_id, deltas)
        run_concurrently(self.spark, *commits)

    def republish(self) -> None:
        """Recompute all balances and profit rows from the stored orders and spend."""
        entries = (
            to_entries(t.read())
            for t, to_entries in self._entries_of.items()
            if t.exists()
        )
        accounts = self.balances.replace(
            self._summed(*entries).selectExpr("*", "-1L AS batch")
        )
        self.published.replace(
            select_report_columns(postings.profit_rows(accounts, self.settings))
        )

    def read(self) -> DataFrame:
        """Return the profit table, creating it if no batch has been processed yet."""
        if not self.published.exists():
            self.republish()
        return self.published.read()

    def _add(self, batch_id: int, deltas: DataFrame) -> None:
        pools = materialize(self.balances.read_groups(deltas.select(*POOL_KEY)))
        unapplied = anti_join(deltas, pools.filter(f"batch = {batch_id}"), ACCOUNT_KEY)
        accounts = materialize(
            self._summed(pools, unapplied).selectExpr("*", f"{batch_id}L AS batch")
        )
        rows = select_report_columns(postings.profit_rows(accounts, self.settings))
        run_concurrently(
            self.spark,
            lambda: self.balances.upsert(accounts),
            lambda: self.published.replace_groups(postings.profit_keys(accounts), rows),
        )

    def _summed(self, *entries: DataFrame) -> DataFrame:
        empty_df = create_local_dataframe(self.spark, [], postings.ENTRY_SCHEMA)
        return postings.balances([empty_df, *entries], self.settings)
