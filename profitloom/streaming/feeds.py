"""Streaming inputs, read from either a prepared table or the raw files it is built from.

Raw files are processed in two stages. A dedicated ingestion stream decodes each new file once,
quarantines invalid files, and appends the rows to a folder with the prepared table's schema. The
job's stream reads that folder, so its state and logic are the same for both sources. Spark exposes
an appended file only once it is fully written, so an interruption can at worst deliver duplicate
rows, which every stream handles idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from profitloom.filesystem import Folder
from profitloom.functions.text import is_in
from profitloom.operators.keyed import first_per_key
from profitloom.plans.books import Books
from profitloom.plans.ingest.workbooks import materialize_sheets
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.inputs import LandingStream, stream_input
from profitloom.sources.pages import (
    LIST_KEYS,
    page_insights,
    page_orders,
    rejected_pages,
    validate_pages,
)
from profitloom.sources.schemas import INPUT_SCHEMAS
from profitloom.sources.workbooks import (
    EXPENSES_EXPORT,
    audit_export_files,
    extract_export_rows,
)
from profitloom.streaming.runner import TriggerConfig, run_stream

# Tables that can be loaded from API pages: table -> (endpoint, record parser, key columns).
_PAGINATED_FEEDS = {
    "order_feed": ("orders", page_orders, ["id"]),
    "ad_insights": ("insights", page_insights, ["ad_id", "date_start"]),
}


class Feed:
    """Source of `order_feed`, `ad_insights` or `expense_rows` rows for the stream called `name`.

    With `from_raw`, rows come from API pages or expense workbooks instead of the prepared table.
    Records inherit their page's `seq`, and duplicates within a page resolve to the last occurrence.
    Invalid pages go to `<name>_rejected_pages`; workbooks are audited in `<name>_workbook_audit`.

    The `seq` values of pages and prepared rows are not comparable, so restarting a stream with a
    different `from_raw` value raises `ValueError`.
    """

    def __init__(
        self,
        out: Output,
        data_dir: str,
        name: str,
        table: str,
        pace: TriggerConfig,
        from_raw: bool,
    ) -> None:
        self.out = out
        self.spark = out.spark
        self.data_dir = data_dir
        self.name = name
        self.table = table
        self.from_raw = from_raw
        self._files_per_batch = pace.files_per_batch
        self._decoder = f"{name}_{table}"
        self._decoded = out.path(f"decoded/{self._decoder}")

        checkpoints = Folder(self.spark, out.path("checkpoints"))
        if (
            checkpoints.holds(f"{name}/offsets")
            and checkpoints.holds(self._decoder) != from_raw
        ):
            raise ValueError(
                f"{out.path(name)} was started with from_raw={not from_raw}"
            )

    def stream(self) -> DataFrame:
        if self.from_raw:
            return stream_input(self.spark, self._decoded, self.table)
        return stream_input(
            self.spark, self.data_dir, self.table, self._files_per_batch
        )

    def sweep(self) -> None:
        """Decode the raw files that have arrived since the previous call."""
        if not self.from_raw:
            return
        input_name = "api_pages" if self.table in _PAGINATED_FEEDS else "workbook_files"
        staging_dir = self.out.path(f"staged/{self._decoder}")
        landing = LandingStream(self.spark, self.data_dir, input_name, staging_dir)
        files_df = landing.stream(self._files_per_batch)
        run_stream(
            files_df,
            self._decode,
            self.out,
            self._decoder,
            TriggerConfig(),
            landings=[landing],
        )

    def _decode(self, files_df: DataFrame, _: int) -> None:
        decoded_df = (
            self._records(files_df)
            if self.table in _PAGINATED_FEEDS
            else self._charges(files_df)
        )
        conformed_df = decoded_df.to(StructType.fromDDL(INPUT_SCHEMAS[self.table]))
        conformed_df.write.mode("append").parquet(
            f"{self._decoded}/{self.table}.parquet"
        )

    def _records(self, files_df: DataFrame) -> DataFrame:
        """Parse this feed's pages, deduplicate records per page and quarantine invalid pages.

        Pages with an unknown endpoint are also quarantined, as they may be intended for this feed.
        """
        endpoint, parse_records, key_columns = _PAGINATED_FEEDS[self.table]
        is_other_endpoint = is_in("endpoint", sorted(LIST_KEYS.keys() - {endpoint}))
        pages_df = validate_pages(
            materialize(files_df.filter(f"NOT ({is_other_endpoint})"), self.spark)
        )
        rejected_table = self.out.keyed(
            f"{self.name}_rejected_pages", ["path"], best_first="path"
        )
        rejected_table.upsert(rejected_pages(pages_df))
        return first_per_key(
            parse_records(pages_df).drop("json"), [*key_columns, "seq"], "pos DESC"
        )

    def _charges(self, files_df: DataFrame) -> DataFrame:
        workbooks_df = materialize(files_df.filter(EXPENSES_EXPORT.matches), self.spark)
        sheets_df = materialize_sheets(
            Books(self.spark, self.data_dir, workbook_files=workbooks_df),
            EXPENSES_EXPORT,
        )
        audit_table = self.out.keyed(
            f"{self.name}_workbook_audit", ["path"], best_first="path"
        )
        audit_table.upsert(audit_export_files(sheets_df, EXPENSES_EXPORT))
        return extract_export_rows(sheets_df, EXPENSES_EXPORT)
