"""Marketplace ad spend, from reports downloaded manually for each shop and day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns, totals
from profitloom.functions.dates import date_literal
from profitloom.functions.numbers import amount
from profitloom.functions.text import literal
from profitloom.operators.keyed import first_per_key, join_dimension
from profitloom.settings import DEFAULTS, Settings
from profitloom.sources.ad_reports import extract_campaign_lines


def cost_with_vat_sql(cost: str, settings: Settings = DEFAULTS) -> str:
    """Build SQL that adds VAT to a reported cost, giving the invoiced amount."""
    return amount(
        f"cast({cost} AS decimal(28,4)) * {1 + Decimal(str(settings.vat_rate)):f}"
    )


def daily_spend(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ad spend per shop and day.

    A day may be exported twice, or before it has ended. Spend is cumulative within a day, so the
    maximum is the final total, and summing the files would double-count it.
    """
    accepted = reports.filter("status = 'ok'").selectExpr(
        "date_from AS date",
        f"{literal(settings.marketplace_ad_channel)} AS channel",
        "shop_name AS shop_page",
        "spend_before_vat",
    )
    daily_totals = accepted.groupBy("date", "channel", "shop_page").agg(
        *alias_expressions(files="count(*)", spend_before_vat="max(spend_before_vat)")
    )
    return daily_totals.selectExpr(
        "*", f"{cost_with_vat_sql('spend_before_vat', settings)} AS spend"
    )


def max_report_totals(reports: DataFrame) -> DataFrame:
    """Return the maximum accepted spend per shop-day (null `path`) and one row per rejected file.

    The maximum is independent of arrival order, so a streaming query needs no watermark.
    """
    rejected_path = alias_expressions(path="IF(status = 'ok', NULL, path)")
    return reports.groupBy(
        "status", "shop_name", "date_from", "date_to", *rejected_path
    ).agg(*alias_expressions(spend_before_vat="max(spend_before_vat)"))


def find_duplicate_reports(reports: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return the accepted files and their totals for shop-days with more than one file."""
    accepted = reports.filter("status = 'ok'").selectExpr(
        "shop_name AS shop_page", "date_from AS date", "path", "spend_before_vat"
    )
    return join_dimension(
        accepted, daily_totals.filter("files > 1"), ["shop_page", "date"], "left_semi"
    )


def shop_totals(daily_totals: DataFrame) -> DataFrame:
    """Return lifetime spend per shop, with and without VAT, and its date coverage."""
    return daily_totals.groupBy("channel", "shop_page").agg(
        *alias_expressions(
            days="count(*)", first_date="min(date)", last_date="max(date)"
        ),
        *totals("spend_before_vat", "spend"),
    )


def find_missing_days(
    daily_totals: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the dates from `start` through `end` with no report, for each shop that has any.

    Each shop's dates are collected into one array, whose size is bounded by the requested range.
    """
    start_sql = date_literal(start)
    end_sql = date_literal(end)
    calendar = (
        f"sequence({start_sql}, {end_sql})"
        if start <= end
        else "cast(array() AS array<date>)"
    )
    shop_coverage = daily_totals.groupBy("shop_page").agg(
        *alias_expressions(
            covered=f"collect_set(date) FILTER (WHERE date BETWEEN {start_sql} AND {end_sql})"
        )
    )
    return shop_coverage.selectExpr(
        "shop_page", f"explode(array_except({calendar}, covered)) AS date"
    )


def compute_campaign_roas(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lifetime ROAS per campaign, using the highest-spend report for each shop-day."""
    deduplicated_reports = first_per_key(
        reports.filter("status = 'ok'"),
        ["shop_name", "date_from"],
        "spend_before_vat DESC, path",
    )
    campaigns = (
        extract_campaign_lines(deduplicated_reports)
        .groupBy("shop_name", "campaign")
        .agg(
            *alias_expressions(days="count(DISTINCT date)"),
            *sum_columns("impressions", "clicks", "ad_revenue"),
            *alias_expressions(spend=cost_with_vat_sql("sum(cost)", settings)),
        )
    )
    return campaigns.selectExpr(
        "*", "try_divide(double(ad_revenue), double(spend)) AS roas"
    )
