"""Social ad spend reports, from ad-day grain up to account level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import ad_rules, social_ads
from profitloom.plans.books import Books


def ad_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics and channel per social ad and day."""
    return select_report_columns(Books(spark, data_dir).ad_days)


def campaign_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred channel and total spend for each campaign name."""
    ad_days = Books(spark, data_dir).ad_days
    return select_report_columns(
        social_ads.spend_by(ad_days, "campaign_name", "channel")
    )


def ad_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-level social ad spend per day."""
    return select_report_columns(
        social_ads.spend_by(Books(spark, data_dir).ad_days, "date")
    )


def ad_spend_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return social ad spend per day and channel, with the daily account total."""
    return select_report_columns(Books(spark, data_dir).social_days.drop("ads"))


def ad_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime social ad spend per channel, attributing each ad to its latest channel."""
    return select_report_columns(Books(spark, data_dir).social_totals)


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime spend, CTR and CPC per campaign, with total account spend."""
    return select_report_columns(
        social_ads.campaign_totals(Books(spark, data_dir).ad_days)
    )


def ad_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime metrics and the latest name for each social ad."""
    return select_report_columns(Books(spark, data_dir).ads)


def ad_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up social ad metrics to ad set, campaign and channel level."""
    return select_report_columns(
        social_ads.hierarchy_totals(Books(spark, data_dir).ads)
    )


def ad_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads and ad sets that violate a cost or click threshold, with human-readable reasons."""
    books = Books(spark, data_dir)
    return select_report_columns(
        ad_rules.find_ad_and_adset_violations(books.ads, books.rule_sets)
    )
