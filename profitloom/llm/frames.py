"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitloom.llm.arrays import word_counts
from profitloom.llm.tasks import make_arrow_udf
from profitloom.operators.keyed import join_dimension

BROADCAST_ROWS = 500_000
ROWS_PER_BUCKET = 100_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_key(column: str = "text") -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return short_digest(sanitize_text(column))


def short_digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def word_count(spark: SparkSession, column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    return make_arrow_udf(spark, word_counts, "long")(sanitize_text(column))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost Spark cannot infer from data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a narrow, materialized DataFrame."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def hash_bucket(hash_col: str, row_count: int) -> Column:
    """Return a bucket ID from the leading bits of a 64-bit hash, using enough to keep buckets small."""
    return F.shiftright(
        hash_col, 64 - max(8, (row_count // ROWS_PER_BUCKET).bit_length())
    )


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows with the same `keys`.

    Rows are ordered by `bucket`, then by `order_by`. One window runs over the bucket totals and one
    within each bucket, so no task has to process all the rows of a key. `df` is read twice.
    """
    bucket_keys = [*keys, "_bucket"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    df = df.withColumn("_bucket", bucket)
    totals = df.groupBy(*bucket_keys).agg(F.sum(size).alias("_total"))
    bucket_offsets = totals.select(
        *bucket_keys, sum_preceding(F.col("_total"), keys, ["_bucket"]).alias("_base")
    )
    local_offsets = df.withColumn("offset", sum_preceding(size, bucket_keys, order_by))
    joined = join_dimension(
        local_offsets, bucket_offsets, bucket_keys, "inner", match_nulls=True
    )
    return joined.withColumn("offset", F.col("offset") + F.col("_base")).drop(
        "_bucket", "_base"
    )
