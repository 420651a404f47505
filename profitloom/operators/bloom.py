"""A Bloom filter using built-in functions to prefilter one side of a join before the shuffle.

Spark only injects a runtime Bloom filter for joins with a small, filtered table. This is a blocked
Bloom filter: each key sets five bits of a single 64-bit word. Building it takes one aggregation,
and testing a row takes one probe of a broadcast table with at most `MAX_WORDS` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions

MAX_WORDS = 1 << 21

# The false positive rate is about 0.5% at KEYS_PER_WORD and over 50% beyond MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32

_BITS_PER_KEY = 5


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows of `df` that match `keys` on all key columns, plus some false positives.

    `keys` is read twice and should be materialized. The false positive rate rises as the load
    exceeds `KEYS_PER_WORD`. Above `MAX_KEYS_PER_WORD` the filter is ineffective and is skipped.
    """
    num_keys = keys.count()
    if num_keys > MAX_KEYS_PER_WORD * max_words:
        return df
    num_words = min(1 + num_keys // KEYS_PER_WORD, max_words)

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        bit_positions = (
            f"int(shiftright(_hash, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
        )
        bit_masks = (f"shiftleft(1L, {position})" for position in bit_positions)
        return input_df.selectExpr(
            "*", f"xxhash64({', '.join(keys.columns)}) AS _hash"
        ).selectExpr(
            "* EXCEPT (_hash)",
            f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {num_words} AS _word",
            f"{' | '.join(bit_masks)} AS _bits",
        )

    filter_words = (
        add_hash_columns(keys)
        .groupBy(*alias_expressions(_set_in="_word"))
        .agg(*alias_expressions(_set="bit_or(_bits)"))
    )
    all_bits_set = F.expr("_word = _set_in AND _bits & _set = _bits")
    return (
        add_hash_columns(df)
        .join(F.broadcast(filter_words), all_bits_set, "left_semi")
        .drop("_word", "_bits")
    )
