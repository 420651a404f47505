"""Central dependency graph of input and derived tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from profitloom.operators import (
    bundles,
    catalogue,
    costs,
    discovery,
    fees,
    ledger,
    marketplace_ads,
    orders,
    pnl,
    recipes,
    reconciliation,
    social_ads,
)
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.scratch import materialize
from profitloom.sinks.tally import Tally
from profitloom.sources.ad_reports import parse_reports
from profitloom.sources.inputs import (
    check_input,
    create_empty_input,
    has_input,
    get_input_size_bytes,
    read_input,
    ensure_parallelism,
)
from profitloom.sources.json_leaves import get_latest_order_records, order_leaves
from profitloom.sources.pages import validate_pages
from profitloom.sources.schemas import INPUT_SCHEMAS

# Inputs required for correct profit figures, unless the mapped derived table is supplied instead.
ESSENTIAL_INPUTS = {
    "order_feed": "current_orders",
    "product_feed": "variants",
    "cost_rows": "product_costs",
    "combo_rows": "recipes",
    "cost_overrides": "costs",
    "expense_rows": "charges",
}

# Below this size, the order feed is cheap to shuffle and otherwise has too few input splits to use
# all cores.
LARGE_FEED_BYTES = 32 << 20


class derived:
    """Thread-safe cached property that builds a `Books` table once, on first access."""

    def __init__(self, build: Callable[[Books], DataFrame]) -> None:
        self.build = build
        self.name = build.__name__

    def __get__(self, books: Books | None, owner: type) -> DataFrame | derived:
        if books is None:
            return self
        with books.locks.setdefault(self.name, Lock()):
            if self.name not in vars(books):
                df = self.build(books)
                if columns := books.kept_columns.get(self.name):
                    df = books.given[self.name] = self.keep(
                        books, df.selectExpr(*columns)
                    )
                vars(books)[self.name] = df
        return vars(books)[self.name]

    def keep(self, books: Books, df: DataFrame) -> DataFrame:
        with books.tally.watching(self.name, None, df) as observed_df:
            return materialize(observed_df)


class stored(derived):
    """A derived table that is always materialized by its builder, whether or not a job asks."""

    def keep(self, books: Books, df: DataFrame) -> DataFrame:
        return df


class Books:
    """Registry of the retailer's tables, each built lazily from its dependencies.

    A keyword argument overrides the input or derived table of that name for all downstream
    tables: `Books(spark, data_dir, current_orders=merged).daily_pnl`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        **tables: DataFrame,
    ) -> None:
        if unknown := set(tables) - set(INPUT_SCHEMAS) - set(vars(Books)):
            raise TypeError(f"no such tables: {sorted(unknown)}")
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.given = tables
        self.kept_columns: dict[str, Sequence[str]] = {}
        self.locks: dict[str, Lock] = {}
        self.tally = Tally()
        vars(self).update(tables)

    def input(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return read_input(self.spark, self.data_dir, name)

    def check_essential_inputs(self) -> None:
        """Validate that the order, cost and fee inputs have their declared columns."""
        self.check(
            *(
                name
                for name, table in ESSENTIAL_INPUTS.items()
                if table not in self.given
            )
        )

    def check(self, *inputs: str) -> None:
        """Validate that each input has its declared columns, skipping overridden inputs."""
        validate = partial(check_input, self.spark, self.data_dir)
        run_concurrently(
            self.spark, *(partial(validate, n) for n in inputs if n not in self.given)
        )

    def without(self, *inputs: str) -> Books:
        """Return a copy with the named inputs replaced by empty DataFrames."""
        return self.using(
            **{name: create_empty_input(self.spark, name) for name in inputs}
        )

    def allowing_absent(self, *inputs: str) -> Books:
        """Return a copy that treats the named inputs as empty if they are missing."""
        to_read = (name for name in inputs if name not in self.given)
        return self.without(
            *(n for n in to_read if not has_input(self.spark, self.data_dir, n))
        )

    def using(self, **tables: DataFrame) -> Books:
        """Return a copy with extra overrides, preserving existing ones and materialized tables."""
        books = Books(self.spark, self.data_dir, self.settings, **(self.given | tables))
        books.tally = self.tally
        return books

    def counting_into(self, collector: Tally) -> Books:
        """Return a copy that reports metrics to `collector` as each table is materialized."""
        books = self.using()
        books.tally = collector
        return books

    def keeping(self, *tables: str, **projections: Sequence[str]) -> Books:
        """Return a copy with the named tables materialized eagerly and concurrently for reuse.

        Each keyword argument prunes a table to the columns the job needs. A table that depends
        on another listed table waits for it and reads the materialized result. Tables in
        `projections` are submitted first, followed by `tables` in order.
        """
        books = self.sharing(*tables, **projections)
        run_concurrently(
            self.spark, *(partial(getattr, books, name) for name in books.kept_columns)
        )
        return books

    def sharing(self, *tables: str, **projections: Sequence[str]) -> Books:
        """Like `keeping`, but materialize each table lazily on first access."""
        books = self.using()
        books.kept_columns = projections | {
            name: ["*"] for name in tables if name not in projections
        }
        return books

    def keeps(self, table: str) -> bool:
        """Return whether a table is overridden or marked for materialization, so reuse is cheap."""
        return table in self.given or table in self.kept_columns

    def ready_for_profit(self, *extra_tables: str) -> Books:
        """Materialize the tables that a profit report reuses, plus `extra_tables`."""
        return self.keeping(
            "variant_costs",
            "booked_fees",
            *extra_tables,
            orders=orders.PROFIT_COLUMNS,
            routed_charges=ledger.FEE_COLUMNS,
        )

    def ready_for_products(self) -> Books:
        """Materialize the tables that the product report reuses."""
        return self.keeping(
            "costs", "baskets", "recipes", "combo_names", "combo_transfers"
        )

    def ready_for_all_reports(self) -> Books:
        """Materialize the tables that the daily, lifetime and product reports reuse."""
        return self.keeping(
            *(
                "ad_days",
                "marketplace_days",
                "recipes",
                "combo_names",
                "costs",
                "variant_costs",
            ),
            *(
                "booked_fees",
                "daily_sales",
                "sold_lines",
                "daily_costs",
                "combo_transfers",
            ),
            orders=orders.REPORT_COLUMNS,
            routed_charges=ledger.FEE_COLUMNS,
        )

    # Orders

    @derived
    def current_orders(self) -> DataFrame:
        return orders.current_orders(self.input("order_feed"))

    @derived
    def orders_to_write(self) -> DataFrame:
        """Return current orders for a write step, which gains nothing from shuffling them."""
        if self.given.keys() & {"order_feed", "current_orders"}:
            return self.current_orders
        feed = self.input("order_feed")
        is_large = (
            get_input_size_bytes(self.spark, self.data_dir, "order_feed")
            >= LARGE_FEED_BYTES
        )
        return orders.current_orders(feed, in_place=is_large)

    @derived
    def orders(self) -> DataFrame:
        current = (
            self.orders_to_write
            if "orders" in self.kept_columns
            else self.current_orders
        )
        return orders.enrich_orders(current, self.settings)

    @derived
    def orders_with_first_seq(self) -> DataFrame:
        return self.orders.join(orders.first_seen(self.input("order_feed")), "order_id")

    @stored
    def pages(self) -> DataFrame:
        return validate_pages(ensure_parallelism(self.input("api_pages")))

    # Catalogue and costs

    @derived
    def variants(self) -> DataFrame:
        return catalogue.get_latest_variant_skus(self.input("product_feed"))

    @derived
    def filled_combo_rows(self) -> DataFrame:
        return recipes.fill_groups(self.input("combo_rows"))

    @derived
    def recipes(self) -> DataFrame:
        return recipes.combo_recipes(self.filled_combo_rows, self.settings)

    @derived
    def combo_names(self) -> DataFrame:
        return recipes.combo_names(self.filled_combo_rows, self.settings)

    @derived
    def product_costs(self) -> DataFrame:
        return costs.product_costs(self.input("cost_rows"), self.settings)

    @derived
    def combo_costs(self) -> DataFrame:
        return costs.combo_costs(self.recipes, self.product_costs)

    @derived
    def costs(self) -> DataFrame:
        overrides = costs.get_latest_overrides(self.input("cost_overrides"))
        return costs.resolve_effective_costs(
            self.product_costs, self.combo_costs, overrides
        )

    @derived
    def variant_costs(self) -> DataFrame:
        return costs.variant_costs(self.variants, self.costs)

    # Fees

    @derived
    def coded_expenses(self) -> DataFrame:
        return ledger.parse_coded_rows(self.input("expense_rows"))

    @derived
    def charges(self) -> DataFrame:
        return ledger.deduplicate_charges(self.coded_expenses)

    @derived
    def routed_charges(self) -> DataFrame:
        return ledger.routed_charges(self.charges, self.settings)

    @derived
    def fee_totals(self) -> DataFrame:
        return ledger.fee_totals(self.routed_charges)

    @derived
    def ledger_keys(self) -> DataFrame:
        return ledger.ledger_keys(self.routed_charges)

    @derived
    def named_fee_totals(self) -> DataFrame:
        return ledger.fee_totals_by_name(self.routed_charges)

    @derived
    def orders_with_fees(self) -> DataFrame:
        return fees.join_order_fees(self.orders, self.fee_totals)

    @derived
    def booked_fees(self) -> DataFrame:
        return fees.booked_fees(self.orders, self.named_fee_totals)

    # Ads

    @derived
    def ad_days(self) -> DataFrame:
        return social_ads.ad_days(self.input("ad_insights"))

    @derived
    def ads(self) -> DataFrame:
        return social_ads.ad_totals(self.ad_days)

    @derived
    def rule_sets(self) -> DataFrame:
        return self.input("ad_rules")

    @derived
    def social_days(self) -> DataFrame:
        return social_ads.daily_channel_spend(self.ad_days)

    @derived
    def social_totals(self) -> DataFrame:
        return social_ads.spend_by(self.ads, "channel")

    @derived
    def ad_reports(self) -> DataFrame:
        return parse_reports(ensure_parallelism(self.input("ad_report_files")))

    @derived
    def marketplace_days(self) -> DataFrame:
        return marketplace_ads.daily_spend(self.ad_reports, self.settings)

    @derived
    def marketplace_totals(self) -> DataFrame:
        return marketplace_ads.shop_totals(self.marketplace_days)

    # Profit

    @derived
    def sold_lines(self) -> DataFrame:
        return bundles.sold_lines(self.orders, self.variant_costs, *orders.SHOP_DAY_KEY)

    @derived
    def costed_lines(self) -> DataFrame:
        if self.keeps("sold_lines"):
            return costs.line_costs(self.sold_lines, *orders.SHOP_DAY_KEY)
        return costs.costed_lines(self.orders, self.variant_costs, *orders.SHOP_DAY_KEY)

    @derived
    def daily_costs(self) -> DataFrame:
        return costs.daily_costs(self.costed_lines)

    @derived
    def daily_sales(self) -> DataFrame:
        return orders.daily_sales(self.orders)

    @derived
    def daily_pnl(self) -> DataFrame:
        spend_args = self.social_days, self.marketplace_days, self.settings.pinned_pages
        return pnl.pnl_after_ads(
            self.daily_sales, self.booked_fees, self.daily_costs, *spend_args
        )

    @derived
    def lifetime_sales(self) -> DataFrame:
        return pnl.shop_sales(self.orders)

    @derived
    def lifetime_pnl(self) -> DataFrame:
        spend_args = (
            self.social_totals,
            self.marketplace_totals,
            self.settings.pinned_pages,
        )
        shop_pnl = pnl.pnl_after_ads(
            self.lifetime_sales, self.booked_fees, self.daily_costs, *spend_args
        )
        return shop_pnl.selectExpr(
            "*",
            "gross_margin_amount AS net_profit_after_ads",
            "gross_margin_amount_excess AS net_profit_after_ads_excess",
        )

    @derived
    def lifetime_fee_mix(self) -> DataFrame:
        return fees.fee_mix(self.booked_fees, orders.SHOP_KEY)

    @derived
    def daily_fee_mix(self) -> DataFrame:
        return fees.fee_mix(self.booked_fees, orders.SHOP_DAY_KEY)

    @derived
    def baskets(self) -> DataFrame:
        if self.keeps("sold_lines"):
            return bundles.build_baskets_from_lines(
                self.sold_lines, *orders.SHOP_DAY_KEY
            )
        return bundles.build_sku_baskets(
            self.orders, self.variants, *orders.SHOP_DAY_KEY
        )

    @derived
    def combo_transfers(self) -> DataFrame:
        return bundles.combo_transfers(self.baskets, self.recipes, *orders.SHOP_DAY_KEY)

    @derived
    def product_pnl(self) -> DataFrame:
        transfers = bundles.with_combo_titles(self.combo_transfers, self.combo_names)
        return pnl.product_pnl(
            bundles.build_sales_entries(self.baskets, transfers), self.costs
        )

    # Reconciliation

    @derived
    def control_days(self) -> DataFrame:
        return reconciliation.control_days(self.input("control_totals"))

    @derived
    def counted_days(self) -> DataFrame:
        return reconciliation.counted_days(self.orders, self.control_days)

    @derived
    def order_count_scores(self) -> DataFrame:
        return reconciliation.score_order_counts(self.counted_days, self.control_days)

    @derived
    def refund_formula_scores(self) -> DataFrame:
        return reconciliation.score_refund_formulas(self.orders, self.control_days)

    @derived
    def refund_dating_scores(self) -> DataFrame:
        return reconciliation.score_refund_dating(
            self.orders, self.control_days, self.settings
        )

    @derived
    def net_days(self) -> DataFrame:
        return reconciliation.daily_net(self.orders, self.control_days)

    @derived
    def verdicts(self) -> DataFrame:
        return reconciliation.verdicts(
            self.order_count_scores,
            self.refund_formula_scores,
            self.refund_dating_scores,
            self.net_days,
        )

    # Join key discovery

    @derived
    def listings(self) -> DataFrame:
        return get_latest_order_records(self.pages)

    @derived
    def order_leaves(self) -> DataFrame:
        return order_leaves(self.listings)

    @stored
    def ledger_key_sets(self) -> DataFrame:
        return materialize(
            discovery.ledger_key_sets(self.coded_expenses, self.settings)
        )

    @derived
    def key_paths(self) -> DataFrame:
        return discovery.rank_key_paths(self.order_leaves, self.ledger_key_sets)
