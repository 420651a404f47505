"""Threshold-based alerts for underperforming ads and ad sets."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame

from profitloom.functions.columns import sum_columns
from profitloom.operators.social_ads import ADSET_COLUMNS, CPA, CPC, CTR, METRIC_COLUMNS

RULE_SETS_PER_PASS = 1_000
THRESHOLDS = ["cpc_max", "cpa_max", "ctr_min", "spend_no_result_threshold"]

# Alert templates are in Vietnamese, the language of the team that receives them.
CPC_ALERT = "CPC %s > ngưỡng %s"
CPA_ALERT = "CPA %s > ngưỡng %s"
CTR_ALERT = "CTR %s < ngưỡng %s"
NO_RESULT_ALERT = "Đã chi %s nhưng chưa có kết quả nào"


def _format_money(value: str) -> str:
    return f"replace(format_number(bround({value}, 0), 0), ',', '.') || 'đ'"


def _format_percent(value: str) -> str:
    return f"replace(format_number(bround({value}, 2), 2), ',', '') || '%'"


# Each rule is (violation condition, alert template, format arguments). Null thresholds never trigger.
_RULES = [
    (
        "clicks > 0 AND cpc > cpc_max",
        CPC_ALERT,
        [_format_money("cpc"), _format_money("cpc_max")],
    ),
    ("cpa > cpa_max", CPA_ALERT, [_format_money("cpa"), _format_money("cpa_max")]),
    (
        "impressions > 0 AND ctr < ctr_min",
        CTR_ALERT,
        [_format_percent("ctr"), _format_percent("ctr_min")],
    ),
    (
        "results = 0 AND spend > spend_no_result_threshold",
        NO_RESULT_ALERT,
        [_format_money("spend")],
    ),
]


def find_violations(
    metrics: DataFrame, rule_sets: DataFrame, per_pass: int = RULE_SETS_PER_PASS
) -> DataFrame:
    """Return one row per input row and violated rule set, with its `violation_reasons`.

    Rule sets are passed to each task as a scalar subquery result. If this manually maintained list
    exceeds `per_pass`, it is split into batches by name hash and each batch is evaluated separately.
    """
    num_batches = max(1, math.ceil(rule_sets.count() / per_pass))
    batches = (
        rule_sets.filter(f"pmod(hash(rule_set), {num_batches}) = {n}")
        for n in range(num_batches)
    )
    return reduce(DataFrame.union, (_test(metrics, batch) for batch in batches))


def _test(metrics: DataFrame, rule_sets: DataFrame) -> DataFrame:
    thresholds = ", ".join(f"nanvl({name}, NULL) AS {name}" for name in THRESHOLDS)
    rule_set_array = rule_sets.selectExpr(
        f"collect_list(struct(rule_set, {thresholds}))"
    ).scalar()
    reasons = ", ".join(
        f"IF({condition}, format_string('{template}', {', '.join(format_args)}), NULL)"
        for condition, template, format_args in _RULES
    )
    with_thresholds = metrics.withColumn("rule_sets", rule_set_array).selectExpr(
        "*", "inline_outer(rule_sets)"
    )
    return with_thresholds.filter(
        " OR ".join(f"({condition})" for condition, _, _ in _RULES)
    ).selectExpr(
        "rule_set",
        *metrics.columns,
        f"array_compact(array({reasons})) AS violation_reasons",
    )


def find_ad_and_adset_violations(ads: DataFrame, rule_sets: DataFrame) -> DataFrame:
    """Return violations for individual ads and whole ad sets, distinguished by `level`."""
    metrics = ads.groupingSets(
        [[*ADSET_COLUMNS, "ad_id"], ADSET_COLUMNS], *ADSET_COLUMNS, "ad_id"
    ).agg(*sum_columns(*METRIC_COLUMNS))
    return find_violations(
        metrics.selectExpr("*", CTR, CPC, CPA), rule_sets
    ).selectExpr(
        "rule_set",
        "IF(ad_id IS NULL, 'adset', 'ad') AS level",
        *ADSET_COLUMNS,
        "ad_id",
        "spend",
        "violation_reasons",
    )
