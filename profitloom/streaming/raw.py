"""Streaming daily profit computed directly from incoming API pages, workbooks and ad reports.

Fees and costs are updated here along with orders and ad spend. Stored orders affected by a new
charge or cost are repriced and posted as order updates. Three indexes record every mapping seen
from fee key to order, variant to order and fee key to charge, so a batch reads only the affected
order and ledger buckets. An index is written before the rows it references, and a stale entry only
costs an extra lookup.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from profitloom.filesystem import Folder
from profitloom.operators import ledger, social_ads
from profitloom.operators.fees import order_keys
from profitloom.operators.keyed import semi_join
from profitloom.operators.ledger import CHARGE_KEY, FEE_KEY
from profitloom.operators.orders import (
    PROFIT_COLUMNS,
    SHOP_DAY_KEY,
    enrich_orders,
    explode_order_lines,
)
from profitloom.plans.books import Books
from profitloom.plans.ingest import stores
from profitloom.plans.ingest.audit import decode_all, landed_files
from profitloom.plans.ingest.pages import quarantine_pages
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sinks.tables import UpsertDiff, KeyedTable
from profitloom.sources.inputs import RAW_FOLDERS, LandingStream, get_input_fingerprint
from profitloom.sources.pages import page_insights
from profitloom.sources.workbooks import EXPENSES_EXPORT, extract_export_rows
from profitloom.streaming.live_books import LiveLedger
from profitloom.streaming.live_costs import LiveCostTracker
from profitloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    multiplex_streams,
    rebuild_if_stale,
    run_stream,
    demultiplex_batch,
)

_TABLE_NAME = "live_raw_daily_pnl"
_INDEXED = "_INDEXED"


def stream_profit_from_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain `live_raw_daily_pnl` from raw files alone, regardless of arrival order.

    The result always matches a full load of the same files. The order, ad-day, variant, cost and
    ledger stores are also maintained, so refreshes and exports can run from `out_dir` whenever the
    stream is stopped. Every file is logged in `live_landed_files` with its row count or the reason
    it produced no rows, and invalid pages are quarantined in `rejected_pages`.
    Changes to `cost_overrides.csv` or the settings are applied on the next start.
    """
    out = Output(spark, out_dir)
    ingestor = _RawBatchIngestor(
        stores.from_raw_inputs(Books(spark, data_dir, settings)), out
    )
    fingerprint = settings, get_input_fingerprint(spark, data_dir, "cost_overrides")
    rebuild_if_stale(out, _TABLE_NAME, fingerprint, ingestor.rebuild)
    sources = [
        LandingStream(spark, data_dir, n, out.path(f"staged/{_TABLE_NAME}/{n}"))
        for n in RAW_FOLDERS
    ]
    files = multiplex_streams(
        *(source.stream(pace.files_per_batch) for source in sources)
    )
    run_stream(files, ingestor.on_batch, out, _TABLE_NAME, pace, landings=sources)
    stores.create_missing_stores(ingestor.empty, out)
    return ingestor.live.read()


def _get_index_table(
    out: Output, name: str, lookup_keys: list[str], record_keys: list[str]
) -> KeyedTable:
    return out.keyed(
        f"live_raw_{name}", [*lookup_keys, *record_keys], bucket_by=lookup_keys
    )


class _RawBatchIngestor:
    """Ingests micro-batches of raw files into the live ledger and the stores."""

    def __init__(self, empty_books: Books, out: Output) -> None:
        self.empty = empty_books
        self.out = out
        self.spark = out.spark
        self.settings = empty_books.settings
        self.live = LiveLedger(out, _TABLE_NAME, "live_raw", empty_books.settings)
        self.order_store = stores.open_store(out, "order_store")
        self.ledger = out.keyed("ledger_store", CHARGE_KEY, bucket_by=CHARGE_KEY)
        self.orders_by_key = _get_index_table(
            out, "orders_by_key", FEE_KEY, ["order_id"]
        )
        self.orders_by_variant = _get_index_table(
            out, "orders_by_variant", ["variant_id"], ["order_id"]
        )
        self.charges_by_key = _get_index_table(
            out, "charges_by_key", FEE_KEY, CHARGE_KEY
        )
        self.costs = LiveCostTracker(empty_books, out, self.live.costs)

    def on_batch(self, batch: DataFrame, number: int) -> None:
        live_ledger = self.live
        raw_books = self.empty.using(
            **dict(zip(RAW_FOLDERS, demultiplex_batch(batch, self.spark)))
        )
        books, sheets = run_concurrently(
            self.spark,
            lambda: raw_books.keeping("pages", "ad_reports"),
            partial(decode_all, raw_books),
        )
        ad_updates = social_ads.get_latest_ad_days(page_insights(books.pages))
        marketplace_updates = books.marketplace_days.select(
            *SHOP_DAY_KEY, "spend_before_vat"
        )
        cost_updates, charge_result, raw_orders, ad_day_diff, marketplace_diff, _ = (
            run_concurrently(
                self.spark,
                lambda: self.costs.take_in(books.pages, sheets),
                lambda: self._new_charges(sheets),
                lambda: materialize(stores.pulled_orders(books)),
                lambda: live_ledger.ad_days.preview(ad_updates, "seq DESC"),
                lambda: live_ledger.marketplace_days.preview(
                    marketplace_updates, "spend_before_vat DESC"
                ),
                lambda: self._list_files(books, sheets),
            )
        )
        charge_diff, fee_keys = charge_result or (None, None)
        order_updates = enrich_orders(raw_orders, self.settings)
        order_diff = live_ledger.preview_orders(
            order_updates, self._mispriced(fee_keys, cost_updates), cost_updates
        )

        latest_versions = order_diff.new.selectExpr("order_id AS id", "seq")
        run_concurrently(
            self.spark,
            lambda: self.order_store.upsert(
                semi_join(raw_orders, latest_versions, latest_versions.columns)
            ),
            lambda: stores.open_store(self.out, "ad_day_store").upsert(
                ad_day_diff.new.drop("seq")
            ),
            lambda: self._index_orders(order_diff.new),
        )
        spend_diffs = {
            live_ledger.ad_days: ad_day_diff,
            live_ledger.marketplace_days: marketplace_diff,
        }
        live_ledger.post(number, {live_ledger.orders: order_diff} | spend_diffs)

        # Commit charges and costs last: a retry needs their previous state to detect the changes.
        if charge_diff:
            charge_diff.commit()
            self._ledger_version().write_text(_INDEXED, "")
        if cost_updates is not None:
            live_ledger.costs.upsert(cost_updates)
        stores.create_missing_stores(self.empty, self.out)

    def rebuild(self) -> None:
        """Recompute dates, prices and postings for all orders with current settings and costs."""
        live_ledger = self.live
        if self.costs.exist():
            live_ledger.costs.replace(self.costs.work_out_all())
        if self.ledger.exists():
            live_ledger.fees.replace(
                self.empty.using(charges=self.ledger.read()).fee_totals
            )
            self.charges_by_key.replace(self._fee_keys_of(self.ledger.read()))
        if live_ledger.orders.exists():
            orders = enrich_orders(self.order_store.read(), self.settings)
            orders = materialize(orders.select("seq", *PROFIT_COLUMNS))
            self._index_orders(orders)
            live_ledger.orders.replace(live_ledger.priced(orders))
        if live_ledger.published.exists():
            live_ledger.republish()

    def _list_files(self, books: Books, sheets: DataFrame) -> None:
        quarantine_pages(books, self.out)
        audit_rows = landed_files(books, sheets).dropDuplicates(["kind", "item"])
        self.out.keyed("live_landed_files", ["kind", "item"]).upsert(
            materialize(audit_rows)
        )

    def _new_charges(self, sheets: DataFrame) -> tuple[UpsertDiff, DataFrame] | None:
        """Refresh fee totals and return the uncommitted ledger diff and the affected fee keys.

        A charge can replace its duplicate from a later export, which may have had another fee key.
        """
        parsed_charges = ledger.parse_coded_rows(
            extract_export_rows(sheets, EXPENSES_EXPORT)
        )
        if parsed_charges.isEmpty():
            return None
        incoming = materialize(ledger.deduplicate_charges(parsed_charges))
        diff = self.ledger.preview(incoming, ledger.EXPORT_ORDER)
        route_charges = partial(ledger.routed_charges, settings=self.settings)
        fee_keys = materialize(
            route_charges(incoming.unionByName(diff.old)).select(*FEE_KEY).distinct()
        )
        self._index_charges(diff.new)
        affected_charges = diff.groups(
            materialize(self.charges_by_key.read_groups(fee_keys).select(*CHARGE_KEY))
        )
        totals = ledger.fee_totals(
            semi_join(route_charges(affected_charges), fee_keys, FEE_KEY)
        )
        self.live.fees.replace_groups(fee_keys, totals)
        return diff, fee_keys

    def _index_charges(self, new: DataFrame) -> None:
        """Index new charges, first reindexing the whole ledger if a batch job wrote to it last."""
        if self.ledger.exists() and not self._ledger_version().holds(_INDEXED):
            self.charges_by_key.replace(self._fee_keys_of(self.ledger.read()))
        self.charges_by_key.upsert(self._fee_keys_of(new))

    def _ledger_version(self) -> Folder:
        return Folder(
            self.spark, f"{self.ledger.path}/{self.ledger.live_versions()[-1]}"
        )

    def _fee_keys_of(self, charges: DataFrame) -> DataFrame:
        keyed_charges = ledger.with_fee_keys(charges, self.settings).filter(
            "join_key IS NOT NULL"
        )
        return keyed_charges.select(*FEE_KEY, *CHARGE_KEY)

    def _index_orders(self, orders: DataFrame) -> None:
        lines = explode_order_lines(orders, "order_id").filter("variant_id IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.orders_by_key.upsert(order_keys(orders, "order_id")),
            lambda: self.orders_by_variant.upsert(lines.drop("pos").distinct()),
        )

    def _mispriced(
        self, fee_keys: DataFrame | None, costs: DataFrame | None
    ) -> DataFrame | None:
        """Return the stored orders that match one of `fee_keys` or contain a variant in `costs`."""
        if not self.live.orders.exists():
            return None
        if not (self.orders_by_key.exists() and self.orders_by_variant.exists()):
            self._index_orders(self.live.orders.read())
        matches = [] if fee_keys is None else [self.orders_by_key.read_groups(fee_keys)]
        if costs is not None:
            matches.append(
                self.orders_by_variant.read_groups(costs.select("variant_id"))
            )
        if not matches:
            return None
        order_ids = materialize(
            reduce(DataFrame.union, (df.select("order_id") for df in matches))
        )
        return self.live.orders.read_groups(order_ids)
