"""Production settings shared by the corpus queries and the pipeline."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.llm.mixing.mix import Mix, mix_sources
from profitloom.llm.toxicity.scoring import ToxicityScorer, fit_toxicity

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Flag a 20% holdout set by hashing `doc_id`. Its labels must not be used for training."""
    return F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")


def train_toxicity_scorer(docs: DataFrame, labels: DataFrame) -> ToxicityScorer:
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, cycling through `SOURCE_WEIGHTS`, capped at two epochs."""

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, budget=1.5, max_epochs=2)
