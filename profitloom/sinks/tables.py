"""Versioned Parquet tables with atomic commits, so an interrupted run cannot corrupt them.

Each write goes to a new numbered directory and is committed by adding a `_SUCCESS` marker.
Nothing is overwritten or deleted, so readers always see the last committed snapshot. Concurrent
writes to the same table are not supported.

    daily_pnl/00000001-full/        full snapshot that supersedes all earlier versions
    daily_pnl/00000002-changes/     delta of upserts and deletes on top of the snapshot
    daily_pnl/00000014-merged/      all deltas since the snapshot, compacted into one
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from profitloom.filesystem import Folder
from profitloom.functions.dates import date_literal
from profitloom.operators.keyed import first_per_key, key_hash, semi_join, anti_join
from profitloom.sinks.scratch import materialize
from profitloom.sinks.tally import Tally

SUCCESS_MARKER = "_SUCCESS"
KEYS_FILE = "_keys.json"
INSERT_ONLY_MARKER = "_only_new_keys"
MONTH_PARTITION_COLUMN = "in_month"
BUCKET, BUCKETS = "_bucket", 4096

# Once FOLD_EVERY deltas accumulate, they are compacted into a new snapshot if their total size is
# at least COMPACTION_RATIO of the current one, and into a single delta otherwise. This avoids
# rewriting a large table for a few changes and bounds the number of directories a reader opens.
FOLD_EVERY = 12
COMPACTION_RATIO = 0.1

_VERSION_PATTERN = re.compile(r"\d{8}-(full|changes|merged)")


def writer_without_success_marker(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


class Table:
    """A versioned table where each write is a full snapshot.

    With `by_date`, the table is partitioned by month and each file holds a few sorted dates. Date
    filters then prune partitions and most row groups, without creating a small file for each day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        by_date: bool = False,
        tally: Tally | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.by_date = by_date
        self.tally = tally
        self._folder = Folder(spark, path)
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return bool(self.live_versions())

    def live_versions(self) -> list[str]:
        """Return the latest committed snapshot and the deltas that apply to it, oldest first."""
        live = []
        for version in reversed(self._versions()):
            if live and live[0].endswith("merged") and not version.endswith("full"):
                continue
            if self._folder.holds(f"{version}/{SUCCESS_MARKER}"):
                live.insert(0, version)
                if version.endswith("full"):
                    break
        return live

    def superseded(self) -> list[str]:
        """Return the version paths that new readers no longer use, for retention cleanup."""
        live = self.live_versions()
        older = (
            version for version in self._versions() if version < max(live, default="")
        )
        return [f"{self.path}/{version}" for version in older if version not in live]

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to dates from `start` to `end` inclusive."""
        snapshot, *deltas = self._require_versions()
        if deltas:
            key_config = json.loads(self._folder.read_text(f"{deltas[-1]}/{KEYS_FILE}"))
            return KeyedTable(self.spark, self.path, **key_config).read(start, end)
        return self._scan([snapshot], start, end)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def replace(self, rows: DataFrame, sort_exprs: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as a new full snapshot and return the stored rows.

        With `by_date`, the SQL expressions in `sort_exprs` order the rows within each date.
        """
        version = f"{self._next_number():08d}-full"
        path = f"{self.path}/{version}"
        if self.by_date:
            rows = rows.hint("rebalance", "date").selectExpr(
                "*", f"trunc(date, 'MM') AS {MONTH_PARTITION_COLUMN}"
            )
            with self._watching(version, rows) as observed_df:
                sorted_df = observed_df.sortWithinPartitions(
                    *map(F.expr, (MONTH_PARTITION_COLUMN, "date", *sort_exprs))
                )
                writer_without_success_marker(sorted_df).partitionBy(
                    MONTH_PARTITION_COLUMN
                ).parquet(path)
            # Spark writes no file for an empty partitioned table, so write one to keep the schema.
            if not any(
                name.startswith(MONTH_PARTITION_COLUMN)
                for name in Folder(self.spark, path).names()
            ):
                writer_without_success_marker(rows.limit(0)).mode("append").parquet(
                    path
                )
        else:
            with self._watching(version, rows) as observed_df:
                writer_without_success_marker(observed_df).parquet(path)
        self._complete(version, rows.schema)
        return self._scan([version])

    def _watching(
        self, version: str, rows: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        table_name = self.path.rpartition("/")[2]
        return (
            self.tally.watching(table_name, version, rows)
            if self.tally
            else nullcontext(rows)
        )

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _next_number(self) -> int:
        return max((int(version[:8]) for version in self._versions()), default=0) + 1

    def _require_versions(self) -> list[str]:
        if versions := self.live_versions():
            return versions
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def _complete(self, version: str, schema: StructType) -> None:
        self._folder.write_text(f"{version}/{SUCCESS_MARKER}", "")
        self._schemas[version] = schema

    def _scan(
        self,
        versions: list[str],
        start: dt.date | None = None,
        end: dt.date | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        reader = self.spark.read
        if versions[-1] in self._schemas:
            reader = reader.schema(self._schemas[versions[-1]])
        rows = reader.parquet(*(f"{self.path}/{version}" for version in versions))
        if buckets is not None and BUCKET in rows.columns:
            bucket_list = ", ".join(map(str, buckets)) or "NULL"
            rows = rows.filter(f"{BUCKET} IN ({bucket_list}) OR {BUCKET} IS NULL")
        return filter_date_range(rows, start, end).drop(MONTH_PARTITION_COLUMN, BUCKET)


def filter_date_range(
    rows: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    for comparison, bound in ((">=", start), ("<=", end)):
        if bound:
            rows = rows.filter(f"date {comparison} {date_literal(bound)}")
            if MONTH_PARTITION_COLUMN in rows.columns:
                rows = rows.filter(
                    f"{MONTH_PARTITION_COLUMN} {comparison} {date_literal(bound.replace(day=1))}"
                )
    return rows


@dataclass(frozen=True)
class UpsertDiff:
    """The changes that an uncommitted upsert would make to a keyed table."""

    new: DataFrame
    """The incoming rows that would be inserted or replace existing rows."""
    old: DataFrame
    """The existing rows that would be replaced."""
    merged: Callable[[], DataFrame]
    """Reads the full table with the upsert applied."""
    groups: Callable[[DataFrame], DataFrame]
    """Reads the given groups with the upsert applied, like `read_groups`."""
    commit: Callable[[], None]
    """Commits the upsert."""


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    `best_first` is the SQL ordering used to deduplicate rows by key, such as `seq DESC`. With it,
    upserts are idempotent and order-independent. Without it, the last write wins.

    With `bucket_by`, a subset of the key, rows are clustered by a hash of those columns. Reading
    a few groups then skips the files, row groups and pages of all other buckets. Each bucket is
    sorted by the last `bucket_by` column. If that is an integer, such as an order id, even a
    batch that touches every bucket skips the data below its minimum id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        best_first: str | None = None,
        by_date: bool = False,
        bucket_by: Sequence[str] = (),
        tally: Tally | None = None,
    ) -> None:
        super().__init__(spark, path, by_date=by_date, tally=tally)
        self.keys = list(keys)
        self.best_first = best_first
        self.bucket_by = list(bucket_by)

    def replace(self, rows: DataFrame, sort_exprs: Sequence[str] = ()) -> DataFrame:
        return super().replace(self._clustered(rows), sort_exprs)

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read the current rows, deduplicating only the keys changed since the last snapshot."""
        if (start or end) and "date" not in self.keys:
            return filter_date_range(self.read(), start, end)
        snapshot, *deltas = self._require_versions()
        snapshot_df = self._scan([snapshot], start, end)
        if not deltas:
            return snapshot_df
        delta_df = self._scan(deltas, start, end)
        if all(
            self._folder.holds(f"{version}/{INSERT_ONLY_MARKER}") for version in deltas
        ):
            return snapshot_df.unionByName(delta_df.drop("_deleted", "_version"))
        matched_df = (
            semi_join(snapshot_df, delta_df, self.keys)
            if self.best_first
            else snapshot_df.limit(0)
        )
        return anti_join(snapshot_df, delta_df, self.keys).unionByName(
            self._settle(matched_df, delta_df)
        )

    def read_groups(
        self,
        group_keys: DataFrame,
        start: dt.date | None = None,
        end: dt.date | None = None,
    ) -> DataFrame:
        """Read the current rows matching `group_keys`, which has some or all of the key columns.

        Versions are filtered before they are merged, so the rest of the table is never shuffled
        as long as `group_keys` is small enough to broadcast. If the groups are dates, pass `start`
        and `end` to also avoid a full table scan.
        """
        snapshot, *deltas = self._require_versions()
        buckets, range_predicate = self._reach(group_keys)

        def scan_matching(versions: list[str]) -> DataFrame:
            pruned_df = self._scan(versions, start, end, buckets).filter(
                range_predicate
            )
            return semi_join(pruned_df, group_keys, group_keys.columns)

        return (
            self._settle(scan_matching([snapshot]), scan_matching(deltas))
            if deltas
            else scan_matching([snapshot])
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows. Without `best_first` they must be unique by key."""
        deduplicated_df = (
            first_per_key(rows, self.keys, self.best_first) if self.best_first else rows
        )
        if not self.exists():
            self.replace(deduplicated_df)
        elif not rows.isEmpty():
            self._write_changes(deduplicated_df.selectExpr("*", "false AS _deleted"))

    def insert(self, rows: DataFrame) -> None:
        """Insert rows whose keys must be new and unique, so they can be read without a join."""
        if not self.exists():
            self.replace(rows)
        elif not rows.isEmpty():
            self._write_changes(
                rows.selectExpr("*", "false AS _deleted"), INSERT_ONLY_MARKER
            )

    def replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Atomically overwrite the given groups, such as dates, with `rows`.

        `group_keys` has some or all of the key columns. Groups absent from `rows` are deleted.
        """
        has_full_key = set(self.keys) <= set(group_keys.columns)
        self._replace_part(
            lambda: group_keys if has_full_key else self.read_groups(group_keys), rows
        )

    def replace_where(self, condition: str, rows: DataFrame) -> None:
        """Atomically replace all existing rows that match a SQL condition with `rows`."""
        self._replace_part(lambda: self.read().filter(condition), rows)

    def preview(self, rows: DataFrame, best_first: str) -> UpsertDiff:
        """Compute the diff for upserting rows that outrank the existing ones, without committing.

        Stale rows and duplicates of existing rows are ignored. Columns that `rows` lacks are null.
        """
        incoming_df = first_per_key(rows, self.keys, best_first)
        if not self.exists():
            new = materialize(incoming_df, self.spark)
            return self._change(new, new.limit(0))
        candidates_df = incoming_df.selectExpr("*", "true AS _offered").unionByName(
            self.read_groups(rows.selectExpr(*self.keys)).selectExpr(
                "*", "false AS _offered"
            ),
            allowMissingColumns=True,
        )
        window_spec = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {best_first}, _offered"
        )
        diff_df = candidates_df.selectExpr(
            "*", f"first(_offered) OVER ({window_spec}) AS _changes"
        )
        diff_df = materialize(diff_df.filter("_changes").drop("_changes"), self.spark)
        new = diff_df.filter("_offered").drop("_offered")
        old = diff_df.filter("NOT _offered").drop("_offered")
        return self._change(new, old)

    def _change(self, new: DataFrame, old: DataFrame) -> UpsertDiff:
        def apply_upsert(
            read_existing: Callable[[], DataFrame], rows: DataFrame
        ) -> DataFrame:
            if not self.exists():
                return rows
            return anti_join(read_existing(), new, self.keys).unionByName(rows)

        def read_merged_groups(keys: DataFrame) -> DataFrame:
            return apply_upsert(
                lambda: self.read_groups(keys), semi_join(new, keys, keys.columns)
            )

        return UpsertDiff(
            new,
            old,
            partial(apply_upsert, self.read, new),
            read_merged_groups,
            partial(self.upsert, new),
        )

    def _reach(self, group_keys: DataFrame) -> tuple[list[int] | None, str]:
        """Return the buckets to scan (None if unknown) and a SQL predicate for the id range."""
        if not (self.bucket_by and set(self.bucket_by) <= set(group_keys.columns)):
            return None, "true"
        sort_key = self.bucket_by[-1]
        id_expr = (
            sort_key
            if isinstance(group_keys.schema[sort_key].dataType, IntegralType)
            else "bigint(NULL)"
        )
        agg_exprs = f"collect_set({BUCKET})", f"min({id_expr})", f"max({id_expr})"
        buckets, min_id, max_id = (
            group_keys.selectExpr(sort_key, self._bucket())
            .selectExpr(*agg_exprs)
            .first()
        )
        if min_id is None:
            return buckets, "true"
        return (
            buckets,
            f"{sort_key} >= {min_id} AND {sort_key} <= {max_id} OR {sort_key} IS NULL",
        )

    def _bucket(self) -> str:
        return f"int(pmod({key_hash(self.bucket_by)}, {BUCKETS})) AS {BUCKET}"

    def _clustered(self, rows: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return rows
        bucketed_df = rows.selectExpr("*", self._bucket()).hint("rebalance", BUCKET)
        return bucketed_df.sortWithinPartitions(BUCKET, self.bucket_by[-1])

    def _settle(self, snapshot_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        candidates_df = snapshot_df.selectExpr(
            "*", "false AS _deleted", "0 AS _version"
        ).unionByName(delta_df)
        return (
            self._winners(candidates_df)
            .filter("NOT _deleted")
            .drop("_deleted", "_version")
        )

    def _winners(self, candidates_df: DataFrame) -> DataFrame:
        ordering = ", ".join(filter(None, [self.best_first, "_version DESC"]))
        return first_per_key(candidates_df, self.keys, ordering)

    def _replace_part(self, part: Callable[[], DataFrame], rows: DataFrame) -> None:
        if self.best_first:
            raise ValueError("rows can only be replaced where the last write wins")
        if not self.exists():
            self.replace(rows)
            return
        delta_df = rows.selectExpr("*", "false AS _deleted").unionByName(
            part().selectExpr(*self.keys, "true AS _deleted"), allowMissingColumns=True
        )
        self._write_changes(first_per_key(delta_df, self.keys, "_deleted"))

    def _write_changes(self, rows: DataFrame, *markers: str) -> None:
        versioned_df = rows.selectExpr("*", f"{self._next_number()} AS _version")
        self._append("changes", versioned_df, *markers)
        snapshot, *deltas = self.live_versions()
        if len(deltas) < FOLD_EVERY:
            return
        if sum(
            map(self._folder.bytes_in, deltas)
        ) >= COMPACTION_RATIO * self._folder.bytes_in(snapshot):
            self.replace(self.read())
        elif len(deltas) > 1:
            self._append("merged", self._winners(self._scan(deltas)))

    def _append(self, kind: str, rows: DataFrame, *markers: str) -> None:
        version = f"{self._next_number():08d}-{kind}"
        rows = self._clustered(rows)
        with self._watching(version, rows) as observed_df:
            writer_without_success_marker(observed_df).parquet(f"{self.path}/{version}")
        key_config = {"keys": self.keys, "best_first": self.best_first}
        self._folder.write_text(f"{version}/{KEYS_FILE}", json.dumps(key_config))
        for marker in markers:
            self._folder.write_text(f"{version}/{marker}", "")
        self._complete(version, rows.schema)
