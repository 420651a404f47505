"""Keyed tables whose full versions are stored as native Spark bucketed tables.

Because the files are bucketed by key, a join on that key shuffles only the other side: an incoming
batch or the changes since the last full version. This holds regardless of that side's size, even
if the session's shuffle partition count has changed since the write.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from profitloom.functions.text import literal
from profitloom.sinks.tables import (
    KeyedTable,
    writer_without_success_marker,
    filter_date_range,
)

LAYOUT_FILE = "_layout.json"


class BucketedTable(KeyedTable):
    """A keyed table for large histories, with last-write-wins upserts. Keys must not be null.

    A full version has one bucket per shuffle partition and one file per bucket. Buckets are sorted
    by the last key column, so range filters on recent IDs or dates skip older row groups.
    """

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Return the current rows. Semi and anti joins on the key push down to the buckets."""
        full_version, *change_versions = self._require_versions()
        df = self._bucketed(full_version)
        if change_versions:
            changes_df = self._scan(change_versions)
            unchanged_df = df.join(
                changes_df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged_df.select(df.columns).unionByName(
                self._settle(df.limit(0), changes_df)
            )
        return filter_date_range(df, start, end)

    def replace(self, df: DataFrame, within_date: Sequence[str] = ()) -> DataFrame:
        version = f"{self._next_number():08d}-full"
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned_df = df.repartition(num_buckets, *self.keys)
        with self._catalog_name() as table_name, self._watching(
            version, repartitioned_df
        ) as observed_df:
            writer = (
                writer_without_success_marker(observed_df)
                .bucketBy(num_buckets, *self.keys)
                .sortBy(self.keys[-1])
            )
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._folder.qualified()}/{version}"
            )
        if self._folder.bytes_in(version):
            layout = {
                "buckets": num_buckets,
                "schema": df.schema.toNullable().jsonValue(),
            }
            self._folder.write_text(f"{version}/{LAYOUT_FILE}", json.dumps(layout))
        else:
            # Spark writes no files for an empty bucketed table, so add one to preserve the schema.
            writer_without_success_marker(df.limit(0)).mode("append").parquet(
                f"{self.path}/{version}"
            )
        self._complete(version, df.schema)
        return self._bucketed(version)

    def _bucketed(self, version: str) -> DataFrame:
        if not self._folder.holds(f"{version}/{LAYOUT_FILE}"):
            return self._scan([version])
        layout = json.loads(self._folder.read_text(f"{version}/{LAYOUT_FILE}"))
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({StructType.fromJson(layout['schema']).toDDL()})
                USING parquet CLUSTERED BY ({', '.join(self.keys)}) INTO {layout['buckets']} BUCKETS
                LOCATION {literal(f'{self._folder.qualified()}/{version}')}"""
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Bucketing requires a catalog entry. The table is external, so dropping it keeps its files.
        """
        table_name = f"profitloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
