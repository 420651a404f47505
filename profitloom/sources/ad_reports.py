"""Parse manually downloaded marketplace ad reports: a shop and date preamble, then a CSV table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.dates import parse_iso_date
from profitloom.functions.numbers import parse_count, array_sum, number
from profitloom.functions.text import (
    csv_field_count,
    parse_csv_fields,
    extract_csv_number,
    trim_whitespace,
)

# Labels and column headers as they appear in the marketplace's exports.
SHOP_LABEL = "Tên gian hàng,"
PERIOD_LABEL = "Khoảng thời gian,"
HEADER_PREFIX = "Thứ tự,"
COST = "Chi phí"
IMPRESSIONS = "Lượt hiển thị"
CLICKS = "Lượt nhấp"
AD_REVENUE = "Doanh thu"

PREAMBLE_LINES = 10
IS_REPORT = r"path RLIKE r'^([^/]*/)?[^/]*\.csv\z'"

_STRIP_BOM_SQL = "IF(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content)"
_DATE_PATTERN = r"(\d\d)/(\d\d)/(\d{4})"
_PERIOD_PATTERN = rf"r'^{PERIOD_LABEL}{_DATE_PATTERN}\s*-\s*{_DATE_PATTERN}\z'"


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Parse each CSV at most one directory deep into a row with its shop, dates and `status`.

    A valid file has status "ok", its `header` fields and its data lines in `records`. Any other
    status names the first failed validation. File names are unreliable, so metadata comes from
    the content.
    """
    header_position = (
        f"array_position(transform(lines, l -> startswith(l, '{HEADER_PREFIX}')), true)"
    )
    shop_line = _last_preamble_match_sql(
        f"startswith(l, '{SHOP_LABEL}') AND l != '{SHOP_LABEL}'"
    )
    has_unclosed_quote = (
        """(octet_length(l) - octet_length(replace(l, '"', ''))) % 2 = 1"""
    )
    status = f"""CASE
        WHEN text IS NULL THEN 'unreadable'
        WHEN shop_name IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'no_preamble'
        WHEN date_from != date_to THEN 'multi_day'
        WHEN header IS NULL THEN 'no_header'
        WHEN NOT is_valid_utf8(text) OR exists(table_lines, l -> {has_unclosed_quote}) THEN 'bad_table'
        WHEN NOT array_contains(header, '{COST}') THEN 'no_cost_column'
        ELSE 'ok' END"""
    records = r"filter(table_lines, (l, i) -> i > 0 AND l RLIKE r'\P{IsWhite_Space}')"
    costs = f"transform(records, record -> {extract_csv_number('record', 'cost_at')})"
    total_cost = array_sum(costs, "cost", number("cost"))
    return (
        files_df.filter(IS_REPORT)
        .selectExpr("path", f"string({_STRIP_BOM_SQL}) AS text")
        .selectExpr("*", r"split(replace(text, '\r\n', '\n'), '\n') AS lines")
        .selectExpr(
            "path",
            "text",
            f"transform(slice(lines, 1, {PREAMBLE_LINES}), l -> {trim_whitespace('l')}) AS preamble",
            f"slice(lines, int(nullif({header_position}, 0)), size(lines)) AS table_lines",
        )
        .selectExpr(
            "*",
            f"{trim_whitespace(f'substr({shop_line}, {len(SHOP_LABEL) + 1})')} AS shop_name",
            f"{_last_preamble_match_sql(f'l RLIKE {_PERIOD_PATTERN}')} AS period",
            f"{parse_csv_fields('get(table_lines, 0)')} AS header",
        )
        .selectExpr(
            "*",
            f"{_period_date_sql('$3-$2-$1')} AS date_from",
            f"{_period_date_sql('$6-$5-$4')} AS date_to",
        )
        .selectExpr("*", f"{status} AS status")
        # Emit the columns through a generator so that downstream filters do not recompute them.
        .selectExpr(
            "path",
            f"""inline(array(struct(status, shop_name, date_from, date_to, header,
                int(array_position(header, '{COST}')) AS cost_at,
                IF(status = 'ok', {records}, NULL) AS records)))""",
        )
        .selectExpr(
            "* EXCEPT (cost_at)",
            f"IF(status = 'ok', {total_cost}, NULL) AS spend_before_vat",
        )
    )


def audit_reports(reports_df: DataFrame) -> DataFrame:
    """Return one row per parsed file with its status and, if valid, row counts and total cost."""
    return reports_df.selectExpr(
        "path",
        "status",
        "shop_name",
        "date_from",
        "date_to",
        "bigint(array_size(records)) AS row_count",
        f"""bigint(array_size(filter(records, line -> {csv_field_count('line')} < size(header))))
            AS short_rows""",
        "spend_before_vat",
    )


def get_rejected_reports(reports_df: DataFrame) -> DataFrame:
    """Return the files that failed validation and must be downloaded again, with the reason."""
    return reports_df.filter("status != 'ok'").selectExpr(
        "path", "status AS reason", "shop_name", "date_from", "date_to"
    )


def extract_campaign_lines(reports_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per campaign line. Truncated lines are kept and flagged."""
    lines_df = reports_df.selectExpr(
        "path",
        "shop_name",
        "date_from AS date",
        "header",
        "posexplode(records) AS (pos, line)",
    )
    return lines_df.selectExpr("*", f"{parse_csv_fields('line')} AS record").selectExpr(
        "path",
        "pos + 1L AS row_no",
        "shop_name",
        "date",
        "nullif(get(record, 1), '') AS campaign",
        f"{number(_field_by_header_sql(COST))} AS cost",
        "size(record) < size(header) AS is_short",
        f"{parse_count(_field_by_header_sql(IMPRESSIONS))} AS impressions",
        f"{parse_count(_field_by_header_sql(CLICKS))} AS clicks",
        f"{number(_field_by_header_sql(AD_REVENUE))} AS ad_revenue",
    )


def _last_preamble_match_sql(condition: str) -> str:
    return f"try_element_at(filter(preamble, l -> {condition}), -1)"


def _period_date_sql(replacement: str) -> str:
    return parse_iso_date(f"regexp_replace(period, {_PERIOD_PATTERN}, '{replacement}')")


def _field_by_header_sql(column_name: str) -> str:
    return f"get(record, int(array_position(header, '{column_name}')) - 1)"
