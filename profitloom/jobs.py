"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from profitloom.plans.ads import allocation, lifetime, marketplace, social
from profitloom.plans.catalogue import bundles, costs
from profitloom.plans.estimates import predictions, sketches
from profitloom.plans.fees import ledger, matching
from profitloom.plans.ingest import audit, pages, stores, workbooks
from profitloom.plans.profit import reports
from profitloom.plans.quality import discovery, reconciliation
from profitloom.plans.runs import audited, dashboard, export, refresh, totals
from profitloom.plans.sales import orders, refunds
from profitloom.streaming import ads as live_ads
from profitloom.streaming import orders as live_orders
from profitloom.streaming import profit as live_profit
from profitloom.streaming import raw as live_raw

_MODULES = (
    audited,
    export,
    refresh,
    totals,
    dashboard,
    reports,
    orders,
    refunds,
    costs,
    bundles,
    ledger,
    matching,
    social,
    lifetime,
    marketplace,
    allocation,
    pages,
    stores,
    workbooks,
    audit,
    reconciliation,
    discovery,
    sketches,
    predictions,
    live_orders,
    live_ads,
    live_profit,
    live_raw,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}
