"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_INTERNAL_COLUMN_NAMES = """key Size row node id group toxic score ratio shard slot offset order doc spans
    texts tokens rows ids start kept host wrapper vector copies _bucket _position _their_key"""


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences and lines of synthetic words."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1], k=num_words)
    return "".join(
        f"w{rng.randrange(vocabulary):x}{separator}" for separator in separators
    ).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(_INTERNAL_COLUMN_NAMES.split(), F.lit("mine")))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 300), "a"),
    (2, generate_text(1, 300), "b"),
    (3, None, "a"),
    (4, "", None),
    (5, " \t\n ", "a"),
    (6, generate_text(2, 250_000), "b"),
    (7, "Ünï 日本語 😀 𠀀 \x00 no break  it's <|endoftext|>", "é"),
    (8, generate_text(3, 40), None),
    (8, generate_text(3, 40), None),
    (8, generate_text(4, 40), "a"),
    (None, generate_text(5, 60), "a"),
    (None, None, None),
    (-(2**62), "x" * 20_000, "b"),
    (2**62 + 1, "one", "B"),
]
