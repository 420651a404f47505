"""Reconciliation of computed revenue against control totals from the store's daily report.

The report's calculation rules are undocumented, so candidate rules are scored against it. All
candidates for a check are computed in a single pass and aggregated to one row per day. Only the
days covered by the report are compared, and every difference is `computed - control`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.functions.dates import parse_date_prefix
from profitloom.functions.numbers import array_sum, number, total
from profitloom.operators.keyed import join_dimension, top, top_per_key
from profitloom.operators.orders import CANCELLATION_POLICIES, refund_date
from profitloom.operators.refunds import HAS_REFUNDS, REFUND_FORMULAS
from profitloom.settings import DEFAULTS, Settings

DATE_RULES = {"raw": parse_date_prefix("created_on"), "local": "date"}
COUNTING_RULES = [
    (policy, rule) for policy in CANCELLATION_POLICIES for rule in DATE_RULES
]
LEGACY_COUNTING_RULE = ("status_or_cancelled_on", "raw")

REVENUE_COMPONENTS = [
    "item_revenue",
    "discount",
    "refund_value",
    "net_revenue",
    "shipping_fee",
]


def control_days(control_totals: DataFrame) -> DataFrame:
    """Aggregate the store's control totals by day across all branches."""
    return (
        control_totals.withColumnRenamed("report_date", "date")
        .groupBy("date")
        .agg(
            *alias_expressions(
                control_orders="sum(order_count)",
                control_before_refund="sum(item_revenue - discount)",
                control_refund="sum(refund_value)",
                control_net="sum(net_revenue)",
            )
        )
    )


def _filter_to_control_period(
    df: DataFrame, control: DataFrame, *date_exprs: str
) -> DataFrame:
    """Keep rows where any of `date_exprs` falls between the first and last control day, inclusive.

    A report covers a small part of the history, so this avoids reading the amounts of most orders.
    """
    period = control.selectExpr(
        "struct(min(date) AS since, max(date) AS until)"
    ).scalar()
    in_period = " OR ".join(
        f"({expr} >= period.since AND {expr} <= period.until)" for expr in date_exprs
    )
    return df.withColumn("period", period).filter(in_period).drop("period")


def counted_days(orders: DataFrame, control: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue components per counting rule, indexed by `hypothesis`.

    Orders are pre-aggregated by the few attributes that the rules use, and only those aggregates
    are exploded per rule. Days outside the control period are incomplete.
    """
    orders = _filter_to_control_period(orders, control, *DATE_RULES.values())
    group_exprs = {
        f"{rule}_date": expr for rule, expr in DATE_RULES.items()
    } | CANCELLATION_POLICIES
    pre_aggregated = orders.groupBy(*alias_expressions(**group_exprs)).agg(
        *alias_expressions(orders="count(*)"), *totals(*REVENUE_COMPONENTS)
    )
    dates_sql = ", ".join(
        f"IF({policy}, {rule}_date, NULL)" for policy, rule in COUNTING_RULES
    )
    exploded = pre_aggregated.selectExpr(
        "*", f"posexplode(array({dates_sql})) AS (hypothesis, date)"
    )
    return exploded.groupBy("hypothesis", "date").agg(
        *sum_columns("orders"), *totals(*REVENUE_COMPONENTS)
    )


def score_order_counts(daily_totals: DataFrame, control: DataFrame) -> DataFrame:
    """Score each combination of cancellation policy and date rule against the reported order counts."""
    labels = [
        f"'{policy}' AS policy, '{rule}' AS date_rule"
        for policy, rule in COUNTING_RULES
    ]
    computed = daily_totals.selectExpr("hypothesis", "date", "orders AS computed")
    return _score(computed, control, "control_orders", labels)


def score_refund_formulas(orders: DataFrame, control: DataFrame) -> DataFrame:
    """Score each formula against the reported refunds, attributing refunds to the order date."""
    computed = _filter_to_control_period(
        orders.filter(HAS_REFUNDS), control, "date"
    ).selectExpr(
        "date",
        f"posexplode(array({', '.join(REFUND_FORMULAS.values())})) AS (hypothesis, computed)",
    )
    labels = [f"'{formula}' AS formula" for formula in REFUND_FORMULAS]
    return _score(computed, control, "control_refund", labels).drop("exact_days")


def score_refund_dating(
    orders: DataFrame, control: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score whether the report attributes refunds to the order date or the refund date.

    Neither amount nor date has a fallback here, so that only date attribution is tested.
    """
    refunds = orders.selectExpr("date AS order_date", "explode(refunds) AS refund")
    computed = refunds.selectExpr(
        f"{array_sum('refund.refund_line_items', 'line', number('line.subtotal'))} AS computed",
        f"posexplode(array(order_date, {refund_date('refund', settings)})) AS (hypothesis, date)",
    )
    labels = ["'order_date' AS dating", "'refund_date' AS dating"]
    return _score(computed, control, "control_refund", labels).drop("exact_days")


def _score(
    computed: DataFrame, control: DataFrame, control_column: str, labels: Sequence[str]
) -> DataFrame:
    """Return one score row per hypothesis, even with no control days. `hypothesis` is the tiebreaker."""
    pivot_exprs = {
        f"h{n}": f"sum(IF(hypothesis = {n}, computed, NULL))"
        for n in range(len(labels))
    }
    daily_totals = control.join(
        computed.groupBy("date").agg(*alias_expressions(**pivot_exprs)), "date", "left"
    )

    def rounded_sum_sql(expr: str) -> str:
        return f"bround(coalesce(sum({expr}), 0), 2)"

    def score_sql(label: str, computed_column: str) -> str:
        diff = f"coalesce({computed_column}, 0) - {control_column}"
        return f"""struct({label},
            {rounded_sum_sql(computed_column)} AS computed_total, {rounded_sum_sql(control_column)} AS control_total,
            {rounded_sum_sql(diff)} AS diff_total, {rounded_sum_sql(f'abs({diff})')} AS sum_abs_diff,
            count_if({diff} = 0) AS exact_days)"""

    scores = daily_totals.agg(
        *alias_expressions(
            scores=f"array({', '.join(map(score_sql, labels, pivot_exprs))})"
        )
    )
    return scores.selectExpr("posexplode(scores) AS (hypothesis, score)").selectExpr(
        "score.*", "hypothesis"
    )


def select_best_hypothesis(scores: DataFrame) -> DataFrame:
    """Return the hypothesis with the lowest sum of absolute daily errors. Ties go to the first listed."""
    return scores.orderBy("sum_abs_diff", "hypothesis").limit(1)


def daily_net(orders: DataFrame, control: DataFrame) -> DataFrame:
    """Reconcile sales, refunds and net revenue for each control day using the production rules."""
    events = orders.selectExpr(
        "date", "before_refund", "explode(array_prepend(refund_events, NULL)) AS refund"
    )
    computed = events.groupBy(
        *alias_expressions(date="coalesce(refund.refund_date, date)")
    ).agg(
        *alias_expressions(
            sold=total("IF(refund IS NULL, before_refund, NULL)"),
            refunded=total("refund.amount"),
        )
    )
    sales_sql = "coalesce(sold, 0)"
    refunds_sql = "coalesce(refunded, 0)"
    metrics = {
        "before_refund": sales_sql,
        "refund": refunds_sql,
        "net": f"{sales_sql} - {refunds_sql}",
    }
    return control.join(computed, "date", "left").selectExpr(
        "date",
        *(
            f"bround({expr}, 2) AS {prefix}_{name}"
            for name, computed_sql in metrics.items()
            for prefix, expr in (
                ("computed", computed_sql),
                ("control", f"control_{name}"),
                ("diff", f"{computed_sql} - control_{name}"),
            )
        ),
    )


def daily_components(daily_totals: DataFrame, control: DataFrame) -> DataFrame:
    """Return revenue components per control day under the legacy and best-scoring counting rules."""
    best_hypothesis = (
        select_best_hypothesis(score_order_counts(daily_totals, control))
        .select("hypothesis")
        .scalar()
    )
    approaches = control.withColumn("best", best_hypothesis).selectExpr(
        "*",
        f"""stack(2, 'old', {COUNTING_RULES.index(LEGACY_COUNTING_RULE)}, 'best', best)
            AS (approach, hypothesis)""",
    )
    policies, date_rules = (
        ", ".join(map(repr, names)) for names in zip(*COUNTING_RULES)
    )
    return approaches.join(daily_totals, ["hypothesis", "date"], "left").selectExpr(
        "approach",
        "date",
        f"elt(hypothesis + 1, {policies}) AS policy",
        f"elt(hypothesis + 1, {date_rules}) AS date_rule",
        "coalesce(orders, 0) AS orders",
        *(f"bround(coalesce({name}, 0), 2) AS {name}" for name in REVENUE_COMPONENTS),
        "coalesce(orders, 0) - control_orders AS diff_orders",
        "bround(coalesce(net_revenue, 0) - control_net, 2) AS diff_net",
    )


def verdicts(
    count_scores: DataFrame,
    formula_scores: DataFrame,
    dating_scores: DataFrame,
    daily_net_df: DataFrame,
) -> DataFrame:
    """Summarize the best-scoring rule for each check and the residual error of the production rules."""

    def summarize_check(
        df: DataFrame, check_name: str, best_rule_sql: str, *metric_exprs: str
    ) -> DataFrame:
        names = ["computed_total", "control_total", "sum_abs_diff"]
        columns = (
            f"double({expr}) AS {name}"
            for name, expr in zip(names, metric_exprs or names)
        )
        return df.selectExpr(
            f"'{check_name}' AS check_name", f"{best_rule_sql} AS best", *columns
        )

    net_metrics = map(total, ("computed_net", "control_net", "abs(diff_net)"))
    return reduce(
        DataFrame.unionByName,
        [
            summarize_check(
                select_best_hypothesis(count_scores),
                "order_counts",
                "concat(policy, '|', date_rule)",
            ),
            summarize_check(
                select_best_hypothesis(formula_scores), "refund_formula", "formula"
            ),
            summarize_check(
                select_best_hypothesis(dating_scores), "refund_dating", "dating"
            ),
            summarize_check(daily_net_df, "daily_net", "'production'", *net_metrics),
        ],
    )


def find_worst_days(daily_net_df: DataFrame, limit: int) -> DataFrame:
    """Return the control days with the largest absolute net revenue error. Ties go to the later date."""
    daily_diffs = daily_net_df.selectExpr("date", "diff_net")
    ranked = top(daily_diffs, ["-abs(diff_net)", "-unix_date(date)"], limit, "day_rank")
    return ranked.selectExpr("date", "day_rank", "diff_net")


def sample_orders_per_day(
    orders: DataFrame, days: DataFrame, limit_per_day: int
) -> DataFrame:
    """Return the earliest ingested orders for each given day. `orders` must include `first_seq`."""
    return top_per_key(
        join_dimension(orders, days, "date", "inner"),
        ["date"],
        "first_seq",
        limit_per_day,
    )


def build_drilldown(sampled_orders: DataFrame) -> DataFrame:
    """Select the columns needed to manually check the worst days' orders against the store's UI."""
    return sampled_orders.selectExpr(
        "date",
        "day_rank",
        "diff_net",
        "position",
        "order_id",
        "name",
        "order_number",
        "created_on",
        "status",
        "cancelled_on",
        "item_revenue",
        "discount",
        "bround(before_refund, 2) AS before_refund",
        "bround(refund_value, 2) AS refund_value",
        "bigint(size(refund_events)) AS refund_count",
    )


def refund_samples(
    orders: DataFrame, control: DataFrame, sample_size: int
) -> DataFrame:
    """Return the first refunded orders on control days by `first_seq`, with their raw `refunds`."""
    refunded_orders = join_dimension(
        orders.filter(HAS_REFUNDS), control, "date", "left_semi"
    )
    columns = ["order_id", "name", "date", "total_line_items_price", "total_discounts"]
    return top(
        refunded_orders.selectExpr(*columns, "refunds", "first_seq"),
        ["first_seq"],
        sample_size,
    ).selectExpr(
        "position",
        *columns,
        "size(refunds) AS refund_count",
        f"bround({REFUND_FORMULAS['price_times_qty']}, 2) AS price_times_qty",
        "refunds",
    )
