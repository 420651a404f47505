"""Skew-resistant ranking, deduplication and join operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.sinks.scratch import materialize_observing

MAX_MARKED_BLOCKS = 1 << 18

_BLOCK_WORDS = 16


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `limit` rows per key by a SQL ordering, ranked from 1.

    Spark applies the `row_number` limit both before and after the shuffle, so each task
    shuffles at most `limit` rows per key, even for hot keys.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_column}")
    return ranked.filter(f"{rank_column} <= {int(limit)}")


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row by a SQL ordering. Null is a valid key value."""
    return top_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def first_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    most_blocks: int = MAX_MARKED_BLOCKS,
) -> DataFrame:
    """Deduplicate like `first_per_key`, without sorting or shuffling the full rows.

    Intended for wide rows read directly from Parquet. The rows to keep are selected using only
    the key and ordering columns and recorded in a bitmap with one bit per row of each file.
    A second scan filters on that bitmap, which is broadcast in blocks of 1,024 bits. If there
    are more than `most_blocks` blocks, this falls back to shuffling the full rows.
    """
    indexed_rows = rows.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS _file", "_metadata.row_index AS _row"
    )
    block_index = f"_row DIV {64 * _BLOCK_WORDS}"
    word_index = f"int(_row DIV 64 % {_BLOCK_WORDS})"
    bit_mask = "shiftleft(1L, int(_row % 64))"
    bitmap_words = ", ".join(
        f"bit_or(IF({word_index} = {n}, {bit_mask}, 0))" for n in range(_BLOCK_WORDS)
    )
    blocks = first_per_key(indexed_rows, keys, order_by).groupBy(
        *alias_expressions(_in_file="_file", _block=block_index)
    )
    bitmaps, metrics = materialize_observing(
        blocks.agg(*alias_expressions(_marks=f"array({bitmap_words})")),
        blocks="count(*)",
    )
    if metrics.blocks > most_blocks:
        return first_per_key(rows, keys, order_by)
    is_marked = F.expr(
        f"_file = _in_file AND {block_index} = _block AND _marks[{word_index}] & {bit_mask} != 0"
    )
    return indexed_rows.join(F.broadcast(bitmaps), is_marked, "left_semi").drop(
        "_file", "_row"
    )


def top(
    rows: DataFrame,
    sort_expressions: Sequence[str],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `limit` rows overall in ascending `sort_expressions` order, ranked from 1.

    Each task emits at most `limit` rows.
    """
    top_rows = rows.orderBy(*map(F.expr, sort_expressions)).limit(limit)
    collected = top_rows.selectExpr(
        f"collect_list(struct({', '.join(sort_expressions)}, struct(*) AS row)) AS rows"
    )
    ranked = collected.selectExpr("posexplode(sort_array(rows).row) AS (pos, row)")
    return ranked.selectExpr("row.*", f"pos + 1 AS {rank_column}")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension of unknown size.

    Spark broadcasts the dimension if it is small enough, and otherwise splits skewed partitions
    across tasks. However, it skips that optimization when the join shares its partitioning with
    an adjacent aggregation. Adding a hash of the key to the join condition gives the join its own
    partitioning, plus a leading sort column that makes row comparisons cheap.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{key}" for key in keys]
    equality_op = "<=>" if match_nulls else "="
    conditions = [f"{key_hash(keys)} = {key_hash(right_keys)}"]
    conditions += [
        f"{key} {equality_op} {right_key}" for key, right_key in zip(keys, right_keys)
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(dict(zip(keys, right_keys))),
        F.expr(" AND ".join(conditions)),
        how,
    )
    return joined.drop(*right_keys)


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other`, using null-safe equality."""
    return join_dimension(
        rows, other.selectExpr(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `other`, using null-safe equality."""
    return join_dimension(
        rows, other.selectExpr(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def key_hash(columns: Sequence[str]) -> str:
    """Build SQL that hashes columns as strings, so equal int and bigint values hash the same."""
    return f"xxhash64({', '.join(f'string({column})' for column in columns)})"
