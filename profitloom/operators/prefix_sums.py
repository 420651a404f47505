"""Distributed prefix sums over an indexed table, avoiding a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns


def prefix_sums(
    df: DataFrame, measures: Sequence[str], max_part: int, fan_out: int
) -> DataFrame:
    """Compute exclusive prefix sums of `measures` by `part`, a unique index from 0 to `max_part`.

    A window computes the sums within each group of `fan_out` parts. Each group's offset is
    computed recursively from the group totals, which have `fan_out` times fewer rows.
    """
    group_sql = f"part DIV {int(fan_out)}"
    prefix_exprs = (
        f"sum({m}) OVER (PARTITION BY {group_sql} ORDER BY part) - {m} AS {m}"
        for m in measures
    )
    local_sums = df.selectExpr("part", *prefix_exprs)
    if max_part < fan_out:
        return local_sums
    group_totals = df.groupBy(*alias_expressions(part=group_sql)).agg(
        *sum_columns(*measures)
    )
    group_offsets = prefix_sums(group_totals, measures, max_part // fan_out, fan_out)
    with_offsets = local_sums.selectExpr("*", f"{group_sql} AS group").join(
        group_offsets.selectExpr("part AS group", "struct(*) AS base"), "group"
    )
    return with_offsets.selectExpr(
        "part", *(f"base.{m} + {m} AS {m}" for m in measures)
    )
