"""Streaming jobs for orders and their fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import fees, ledger
from profitloom.operators.history import lookback_rank_sql
from profitloom.operators.ledger import CHARGE_KEY, FEE_KEY
from profitloom.operators.orders import SHOP_DAY_KEY, enrich_orders
from profitloom.session import run_concurrently
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.inputs import create_empty_input
from profitloom.streaming.feeds import Feed
from profitloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    multiplex_streams,
    rebuild_if_stale,
    run_stream,
    demultiplex_batch,
)


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon_days: int | None = None,
    from_raw: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest full record for each order into `live_orders`.

    With `horizon_days` (e.g. 60), updates are ignored once an order reaches that age. Keep the same
    value for the life of the table. With `from_raw`, orders are read from incoming API pages.
    """
    out, name = Output(spark, out_dir), "live_orders"
    rank = "seq" if horizon_days is None else lookback_rank_sql(horizon_days, settings)
    store = out.keyed(name, ["id"], best_first=f"{rank} DESC")
    feed = Feed(out, data_dir, name, "order_feed", pace, from_raw)
    order_updates = feed.stream().dropna(subset="id")
    run_stream(
        order_updates,
        lambda batch, _: store.upsert(batch),
        out,
        name,
        pace,
        landings=[feed],
    )
    orders = store.read() if store.exists() else create_empty_input(spark, "order_feed")
    return select_report_columns(
        enrich_orders(orders, settings),
        "order_id",
        "seq",
        "name",
        "status",
        "financial_status",
        *SHOP_DAY_KEY,
        "refund_value",
        "net_revenue",
    )


def stream_pulled_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest record for each order into `live_orders` from incoming API pages.

    An order inherits its page's `seq`. Invalid pages go to `live_orders_rejected_pages`.
    """
    options = {"from_raw": True, "pace": pace, "settings": settings}
    return stream_orders_upsert(spark, data_dir, out_dir, **options)


def stream_order_fees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_raw: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each order's fees in `live_order_fees`, whether the order or charge arrives first.

    All charges, matched or not, are retained in `live_charges` because an order can arrive or
    change its keys at any time. A batch recomputes only the affected orders and publishes them
    before committing its own rows, so a retry after a failure in between finds the same orders.

    Two indexes map each fee key to the orders and charges that have ever had it, so a batch reads
    only the affected buckets. If the configured source lists change, all orders are rematched.
    With `from_raw`, orders are read from incoming API pages and charges from expense workbooks.
    """
    out = Output(spark, out_dir)
    order_store = out.keyed("live_order_keys", ["order_id"], bucket_by=["order_id"])
    charge_store = out.keyed("live_charges", CHARGE_KEY, bucket_by=CHARGE_KEY)
    orders_by_key = out.keyed(
        "live_orders_by_key", [*FEE_KEY, "order_id"], bucket_by=FEE_KEY
    )
    charges_by_key = out.keyed(
        "live_charges_by_key", [*FEE_KEY, *CHARGE_KEY], bucket_by=FEE_KEY
    )
    fee_table = out.keyed("live_order_fees", ["order_id"])

    order_feed, expense_feed = feeds = [
        Feed(out, data_dir, "live_order_fees", table, pace, from_raw)
        for table in ("order_feed", "expense_rows")
    ]
    order_stream = (
        order_feed.stream()
        .filter("id IS NOT NULL")
        .selectExpr("id AS order_id", "seq", "name", "order_number")
    )
    charge_stream = ledger.parse_coded_rows(expense_feed.stream())

    def update_indexes(orders: DataFrame, charges: DataFrame) -> None:
        keyed_charges = ledger.with_fee_keys(charges, settings).filter(
            "join_key IS NOT NULL"
        )
        run_concurrently(
            spark,
            lambda: orders_by_key.upsert(fees.order_keys(orders, "order_id")),
            lambda: charges_by_key.upsert(keyed_charges.select(*FEE_KEY, *CHARGE_KEY)),
        )

    def publish_fees(orders: DataFrame, charges: DataFrame) -> None:
        totals = ledger.fee_totals(ledger.routed_charges(charges, settings))
        order_fees = select_report_columns(
            fees.join_order_fees(orders, totals),
            "order_id",
            "total_fee",
            "has_fee_data",
        )
        fee_table.upsert(materialize(order_fees))

    def rebuild_fees() -> None:
        if not fee_table.exists():
            return
        stored = order_store.read_or_empty(
            order_stream.schema
        ), charge_store.read_or_empty(charge_stream.schema)
        update_indexes(*stored)
        publish_fees(*stored)

    def on_batch(batch: DataFrame, _: int) -> None:
        order_rows, charge_rows = demultiplex_batch(batch, spark)
        order_diff, charge_diff = run_concurrently(
            spark,
            lambda: order_store.preview(order_rows, "seq DESC"),
            lambda: charge_store.preview(charge_rows, ledger.EXPORT_ORDER),
        )
        update_indexes(order_diff.new, charge_diff.new)
        if fee_table.exists():
            changed_charges = ledger.routed_charges(
                charge_diff.new.unionByName(charge_diff.old), settings
            )
            order_ids = orders_by_key.read_groups(
                changed_charges.select(*FEE_KEY)
            ).select("order_id")
            affected_orders = materialize(
                order_diff.groups(order_ids.union(order_diff.new.select("order_id")))
            )
            charge_keys = charges_by_key.read_groups(
                fees.order_keys(affected_orders)
            ).select(*CHARGE_KEY)
            publish_fees(affected_orders, charge_diff.groups(materialize(charge_keys)))
        else:
            publish_fees(order_diff.merged(), charge_diff.merged())
        run_concurrently(spark, order_diff.commit, charge_diff.commit)

    sources = sorted(settings.marketplace_sources), sorted(settings.direct_sources)
    rebuild_if_stale(out, "live_order_fees", sources, rebuild_fees)
    run_stream(
        multiplex_streams(order_stream, charge_stream),
        on_batch,
        out,
        "live_order_fees",
        pace,
        landings=feeds,
    )
    return fee_table.read_or_empty(
        "order_id bigint, total_fee double, has_fee_data boolean"
    )
