"""Ingestion and validation of manually downloaded marketplace ad reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from profitloom.functions.columns import select_report_columns
from profitloom.operators import marketplace_ads
from profitloom.plans.books import Books
from profitloom.settings import DEFAULTS, Settings
from profitloom.sinks.output import Output
from profitloom.sinks.scratch import materialize
from profitloom.sources.ad_reports import (
    extract_campaign_lines,
    get_rejected_reports,
    audit_reports,
)

REPORTS_START = dt.date(2026, 4, 1)
REPORTS_END = dt.date(2026, 7, 31)


def ad_report_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each report file's shop and date, or its rejection reason.

    Publishes `ad_report_audit`.
    """
    audit = audit_reports(Books(spark, data_dir).ad_reports)
    return Output(spark, out_dir).publish(ad_report_audit=audit)


def ad_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign lines of all accepted reports, with shop and date."""
    lines = extract_campaign_lines(Books(spark, data_dir).ad_reports)
    return select_report_columns(
        lines, "path", "row_no", "shop_name", "date", "campaign", "cost", "is_short"
    )


def ad_report_spend_vat(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each accepted report's spend before and after VAT, for invoice reconciliation."""
    accepted = audit_reports(Books(spark, data_dir).ad_reports).filter("status = 'ok'")
    return select_report_columns(
        accepted.selectExpr(
            "path",
            "shop_name",
            "date_from AS date",
            "row_count",
            "spend_before_vat",
            f"{marketplace_ads.cost_with_vat_sql('spend_before_vat', settings)} AS spend",
        )
    )


def ad_report_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return marketplace ad spend per shop and day, including VAT.

    Publishes `ad_report_daily`, `rejected_ad_reports` and `repeated_ad_reports` (files that
    cover the same shop and day).
    """
    audit = materialize(audit_reports(Books(spark, data_dir).ad_reports))
    daily_spend = marketplace_ads.daily_spend(audit, settings)
    return Output(spark, out_dir).publish(
        ad_report_daily=daily_spend,
        rejected_ad_reports=get_rejected_reports(audit),
        repeated_ad_reports=marketplace_ads.find_duplicate_reports(audit, daily_spend),
    )


def ad_report_shop_totals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lifetime marketplace ad spend per shop, with and without VAT."""
    return select_report_columns(Books(spark, data_dir, settings).marketplace_totals)


def ad_report_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = REPORTS_START,
    end: dt.date = REPORTS_END,
) -> DataFrame:
    """Find each shop's missing report dates between `start` and `end`, inclusive."""
    return marketplace_ads.find_missing_days(
        Books(spark, data_dir).marketplace_days, start, end
    )


def marketplace_campaign_returns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lifetime return on ad spend (ROAS) per marketplace campaign."""
    return select_report_columns(
        marketplace_ads.compute_campaign_roas(
            Books(spark, data_dir).ad_reports, settings
        )
    )
