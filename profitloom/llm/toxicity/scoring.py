"""Train a toxicity scorer on labelled documents and apply it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitloom.functions.columns import alias_expressions
from profitloom.llm.frames import BROADCAST_ROWS, select_id_and_text
from profitloom.llm.toxicity.counting import (
    FOLDS,
    TEXT_SIZE_EXPR,
    aggregate_class_counts,
    count_bigrams,
)
from profitloom.llm.toxicity.models import Models, text_aggregation_key
from profitloom.llm.toxicity.word_codes import rank_words
from profitloom.sinks.scratch import (
    short_lived_scratch,
    short_lived_shuffles,
    temporary_tables,
)

MAX_BROADCAST_BIGRAMS = 1 << 20

# Prior intercept and slope (the result when there are no labels), and the prior's weight in documents.
_PRIOR, _PRIOR_WEIGHT = np.array([-3.0, 3.0]), 0.5


@dataclass(frozen=True)
class ToxicityScorer:
    """Two Kneser-Ney models with a logistic calibration from log-likelihood ratio to probability.

    A score depends only on the document's full text. Null texts and texts without words get a ratio
    of 0 and a low score. Null ids and duplicate rows pass through, extra columns may have any
    names, and empty input returns no rows. Scoring never shuffles the text.
    """

    models: Models
    intercept: float
    slope: float

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score`, `predicted` and per-word log-likelihood `ratio`."""
        ratios = self.models.rate(docs, "doc_id")
        predicted = (self._score() >= 0.5).cast("int").alias("predicted")
        return ratios.select("doc_id", self._score().alias("score"), predicted, "ratio")

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, keeping all columns."""
        return self.models.without(docs, self._score() >= threshold)

    def _score(self) -> Column:
        return 1 / (
            1 + F.exp(-self.intercept - self.slope * _log_scaled_ratio(self.models))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_share: float = 0.002,
    *,
    broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
) -> ToxicityScorer:
    """Train a scorer on the documents that have a `doc_id` and `toxic` (0 or 1) row in `labels`.

    The calibration is fitted on out-of-fold ratios, with duplicate texts assigned to the same fold.
    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If there
    are no labels, the scorer rejects nothing.

    At most `broadcast_bigrams` bigrams are collected and broadcast. The rest are joined, which
    gives the same scores. The broadcast part of the models takes 12 MiB, plus 28 bytes per word id
    in use and 10 to 24 bytes per bigram.
    """
    spark, histograms = docs.sparkSession, []
    with short_lived_shuffles(spark), temporary_tables(spark) as store:
        texts = _labelled_texts(docs, labels, store)
        # Scanning the texts is expensive, so materialize their metadata once.
        metadata = store(
            texts.select(
                "toxic",
                "fold",
                text_aggregation_key(),
                *alias_expressions(size=TEXT_SIZE_EXPR),
            )
        )
        total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
        codes = rank_words(texts, total_bytes)
        counts = count_bigrams(texts, total_bytes, codes)
        for fold in range(FOLDS):
            out_of_fold_models = Models(
                aggregate_class_counts(counts, fold),
                toxic_share,
                broadcast_bigrams,
                codes,
            )
            in_fold = f"fold = {fold}"
            with short_lived_scratch(spark):
                histograms.append(
                    _histogram(
                        texts.filter(in_fold),
                        metadata.filter(in_fold),
                        out_of_fold_models,
                    )
                )
            out_of_fold_models.pair.destroy()
        models = Models(
            aggregate_class_counts(counts), toxic_share, broadcast_bigrams, codes
        )
    return ToxicityScorer(models, *_fit_logistic_regression(np.vstack(histograms)))


def _labelled_texts(
    docs: DataFrame, labels: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return `text`, `fold` and `toxic` rows that can be read repeatedly without a shuffle.

    If there are too many labels to broadcast, each fold is joined separately and materialized.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = store(
        doc_labels.agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
    )
    texts = select_id_and_text(docs).selectExpr(
        "*", f"pmod(xxhash64(text), {FOLDS}) AS fold"
    )
    if doc_labels.count() <= BROADCAST_ROWS:
        return texts.join(F.broadcast(doc_labels), "doc_id").drop("doc_id")
    folds = (
        texts.filter(f"fold = {fold}").join(doc_labels, "doc_id")
        for fold in range(FOLDS)
    )
    return reduce(DataFrame.union, [store(fold.drop("doc_id")) for fold in folds])


def _log_scaled_ratio(models: Models) -> Column:
    """Log-scale the ratio with asinh for calibration, since ratios span orders of magnitude."""
    return F.asinh(F.col("ratio") / models.toxic_share)


def _histogram(texts: DataFrame, metadata: DataFrame, models: Models) -> np.ndarray:
    """Return one row per bin: log-scaled ratio, document count and toxic document count."""
    bins = models.rate(texts, "toxic", keyed=metadata).groupBy(
        F.round(_log_scaled_ratio(models), 2)
    )
    bin_counts = bins.agg(F.count("*"), F.sum("toxic"))
    return np.array(sorted(bin_counts.collect())).reshape(-1, 3)


def _fit_logistic_regression(histogram: np.ndarray) -> list[float]:
    """Fit the intercept and slope by Newton's method, capping each step to avoid overshooting."""
    scaled_ratios, doc_counts, toxic_counts = histogram.T
    design = np.stack([np.ones_like(scaled_ratios), scaled_ratios])
    coefficients = _PRIOR.copy()
    for _ in range(200):
        probabilities = (1 + np.tanh(coefficients @ design / 2)) / 2
        gradient = design @ (
            doc_counts * probabilities - toxic_counts
        ) + _PRIOR_WEIGHT * (coefficients - _PRIOR)
        variances = doc_counts * probabilities * (1 - probabilities)
        step = np.linalg.solve(
            (design * variances) @ design.T + _PRIOR_WEIGHT * np.eye(2), gradient
        )
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return coefficients.tolist()
