"""Control totals and other metrics collected during a write, to avoid rescanning the table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from profitloom.functions.columns import alias_expressions, select_report_columns
from profitloom.functions.numbers import sum_for_report

MONEY_COLUMNS = {
    "amount",
    "spend",
    "revenue",
    "gross_revenue",
    "total_fee",
    "cogs",
    "ads_spend",
    "gross_margin_amount",
}


class WriteMetrics(NamedTuple):
    """Metrics for one completed write."""

    table: str
    version: str | None
    """The version directory of a published table, or None for an intermediate table."""
    figures: dict[str, float]


class Tally:
    """Collects `row_count` and monetary totals for published tables, plus any custom `metrics`.

    `metrics` maps each table name to named SQL aggregate expressions. They are observed in the
    write stage, where Spark counts each partition exactly once even if its task is retried.
    """

    def __init__(self, metrics: Mapping[str, Mapping[str, str]] | None = None) -> None:
        self.metrics = metrics or {}
        self.writes: list[WriteMetrics] = []

    @contextmanager
    def watching(
        self, table: str, version: str | None, df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the DataFrame to write inside the block, and record its metrics on success."""
        metric_exprs = dict(self.metrics.get(table, {}))
        if version:
            money_columns = (name for name in df.columns if name in MONEY_COLUMNS)
            metric_exprs |= {"row_count": "count(*)"} | {
                name: sum_for_report(name) for name in money_columns
            }
        if not metric_exprs:
            yield df
            return
        observation = Observation()
        yield df.observe(observation, *alias_expressions(**metric_exprs))
        self.writes.append(WriteMetrics(table, version, observation.get))

    def measure(self, table: str, df: DataFrame) -> None:
        """Compute and record the metrics of a report without writing it."""
        metrics_row = (
            select_report_columns(df)
            .agg(*alias_expressions(**self.metrics[table]))
            .first()
        )
        self.writes.append(WriteMetrics(table, None, metrics_row.asDict()))

    def last(self, table: str) -> dict[str, float]:
        """Return the metrics of a table's latest write, or an empty dict if there is none."""
        return next((w.figures for w in reversed(self.writes) if w.table == table), {})

    def values(self) -> dict[str, float]:
        """Return the latest value of each custom metric, defaulting to 0 if missing or null."""
        return {
            metric: float(self.last(table).get(metric) or 0)
            for table, metrics in self.metrics.items()
            for metric in metrics
        }
