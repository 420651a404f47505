"""Incremental variant costs, updated from incoming catalogue pages and cost workbooks.

Every API pull includes the catalogue, while cost workbooks are rare. The cost of each SKU is
therefore persisted, and recipes are rolled up only when a batch contains a workbook. Catalogue
pages read only the buckets for their variants and SKUs. Both paths emit only changed costs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from profitloom.operators import catalogue
from profitloom.operators.costs import UNIT_COST, variant_costs
from profitloom.plans.books import Books
from profitloom.plans.ingest.stores import STORES
from profitloom.session import run_concurrently
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize, materialize_observing
from profitloom.sinks.tables import KeyedTable
from profitloom.sources.pages import extract_page_products
from profitloom.sources.workbooks import (
    COMBOS_EXPORT,
    PRODUCTS_EXPORT,
    extract_export_rows,
)

_VARIANT_KEY = ["variant_id"]
_SHEET_ROW_KEY = ["file_name", "modified_at", "row_no"]
_COST_TABLES = ("variants", "product_costs", "recipes", "combo_names")


class LiveCostTracker:
    """Detects changes to `posted_costs`, the table used to price orders, without writing to it."""

    def __init__(
        self, empty_books: Books, out: Output, posted_costs: KeyedTable
    ) -> None:
        self.empty = empty_books
        self.out = out
        self.spark = out.spark
        self.booked = posted_costs
        self.sightings = out.keyed(
            "live_raw_variants",
            _VARIANT_KEY,
            best_first="seq DESC",
            bucket_by=_VARIANT_KEY,
        )
        self.sku_costs = out.keyed("live_raw_sku_costs", ["sku"], bucket_by=["sku"])
        self._sources = {
            "variants": self.sightings,
            "cost_rows": out.keyed(
                "live_raw_cost_rows", _SHEET_ROW_KEY, best_first="row_no"
            ),
            "combo_rows": out.keyed(
                "live_raw_combo_rows", _SHEET_ROW_KEY, best_first="row_no"
            ),
        }

    def exist(self) -> bool:
        return any(source.exists() for source in self._sources.values())

    def take_in(self, pages: DataFrame, sheets: DataFrame) -> DataFrame | None:
        """Upsert a batch and return the variants whose SKU or cost differs from the posted one.

        Returns None if nothing changed. A retry returns the same rows until they are posted.
        """
        updates = {
            "variants": catalogue.get_latest_variant_records(
                extract_page_products(pages), "seq, pos"
            ),
            "cost_rows": extract_export_rows(sheets, PRODUCTS_EXPORT),
            "combo_rows": extract_export_rows(sheets, COMBOS_EXPORT),
        }

        def upsert_source(name: str) -> DataFrame | None:
            if updates[name].isEmpty():
                return None
            self._sources[name].upsert(rows := materialize(updates[name]))
            return rows

        variants, *sheet_rows = run_concurrently(
            self.spark, *(partial(upsert_source, name) for name in updates)
        )
        has_workbooks = any(rows is not None for rows in sheet_rows)
        if variants is None and not has_workbooks:
            return None
        if not self.booked.exists():
            changed = self.work_out_all()
        elif has_workbooks or not self.sku_costs.exists():
            changed = self.work_out_all().subtract(self.booked.read())
        else:
            variant_ids = variants.select(*_VARIANT_KEY)
            changed = self._work_out(variant_ids).subtract(
                self.booked.read_groups(variant_ids)
            )
        changed, metrics = materialize_observing(changed, variants="count(*)")
        return changed if metrics.variants else None

    def work_out_all(self) -> DataFrame:
        """Recompute every variant's cost and overwrite the variant and cost stores."""
        inputs = {
            n: t.read().drop("seq") for n, t in self._sources.items() if t.exists()
        }
        books = self.empty.using(**inputs).sharing(*_COST_TABLES)

        def overwrite_store(table: str) -> None:
            self.out.table(STORES[table]).replace(getattr(books, table))

        sku_costs, *_ = run_concurrently(
            self.spark,
            lambda: self.sku_costs.replace(books.costs.select("sku", *UNIT_COST)),
            *(partial(overwrite_store, table) for table in _COST_TABLES),
        )
        return variant_costs(books.variants, sku_costs)

    def _work_out(self, variant_ids: DataFrame) -> DataFrame:
        """Upsert these variants into the variant store and return them with stored SKU costs."""
        variants = materialize(self.sightings.read_groups(variant_ids).drop("seq"))
        self.out.keyed(STORES["variants"], _VARIANT_KEY).upsert(variants)
        return variant_costs(
            variants, self.sku_costs.read_groups(variants.select("sku"))
        )
