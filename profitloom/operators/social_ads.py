"""Social ad metrics. All aggregates derive from one ad-day table, so every level reconciles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from profitloom.functions.columns import alias_expressions, sum_columns
from profitloom.functions.dates import timestamp_to_business_date, parse_iso_date
from profitloom.functions.numbers import (
    parse_count,
    array_sum,
    number,
    rounded_ratio,
    total,
)
from profitloom.operators.keyed import first_per_key
from profitloom.settings import DEFAULTS, Settings

AD_DAY_KEY = ["ad_id", "date"]
CAMPAIGN_COLUMNS = ["channel", "campaign_id", "campaign_name"]
ADSET_COLUMNS = [*CAMPAIGN_COLUMNS, "adset_id", "adset_name"]
LABEL_COLUMNS = ["ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name"]
METRIC_COLUMNS = ["spend", "impressions", "clicks", "results"]

CHANNELS = ("facebook", "instagram")

OPEN_DAYS = 3
"""Restatement window: the number of days after a date during which its metrics are refetched."""

# The source has no channel field; the team encodes the channel in the campaign name.
INSTAGRAM_PATTERN = "(?i)instagram|(?<![a-z0-9])ig(?![a-z0-9])"

CTR = f"{rounded_ratio('clicks', 'impressions', 2, times=100)} AS ctr"
CPC = f"{rounded_ratio('spend', 'clicks', 2)} AS cpc"
CPA = f"{rounded_ratio('spend', 'results', 2, if_zero='NULL')} AS cpa"


def parse_insights(insights: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse raw insights into typed rows with a channel. `results` sums all action types."""
    return insights.selectExpr(
        *extra_columns,
        "ad_id",
        f"{parse_iso_date('date_start')} AS date",
        *LABEL_COLUMNS,
        f"IF(campaign_name RLIKE '{INSTAGRAM_PATTERN}', 'instagram', 'facebook') AS channel",
        f"{number('spend')} AS spend",
        f"{parse_count('impressions')} AS impressions",
        f"{parse_count('clicks')} AS clicks",
        f"{array_sum('actions.value', 'value', number('value'))} AS results",
    )


def valid_ad_day_records(insights: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse insights and drop rows with a null `ad_id` or `date`."""
    return parse_insights(insights, *extra_columns).filter(
        "ad_id IS NOT NULL AND date IS NOT NULL"
    )


def ad_days(insights: DataFrame) -> DataFrame:
    """Return the latest metrics per ad and day. Restatements replace earlier records."""
    return first_per_key(
        valid_ad_day_records(insights, "seq"), AD_DAY_KEY, "seq DESC"
    ).drop("seq")


def get_latest_ad_days(records: DataFrame) -> DataFrame:
    """Deduplicate API page records to the latest per ad and day, keeping the page's `seq`."""
    valid_records = valid_ad_day_records(records, "seq", "pos")
    return first_per_key(valid_records, AD_DAY_KEY, "seq DESC, pos DESC").drop("pos")


def latest(copies: DataFrame) -> DataFrame:
    """Return the highest-`seq` record per ad and day using a streaming-compatible aggregation."""
    days = copies.groupBy(*AD_DAY_KEY).agg(
        *alias_expressions(copy="max_by(struct(*), seq)")
    )
    return days.selectExpr("copy.*")


def fetched_while_open_sql(open_days: int, settings: Settings = DEFAULTS) -> str:
    """Build a SQL predicate for records fetched within the restatement window."""
    fetch_date = timestamp_to_business_date("fetched_at", settings.utc_offset_minutes)
    return f"datediff({fetch_date}, date) <= {int(open_days)}"


def spend_by(days: DataFrame, *keys: str) -> DataFrame:
    return days.groupBy(*keys).agg(*alias_expressions(spend=total("spend")))


def daily_channel_spend(days: DataFrame) -> DataFrame:
    """Return spend (2 decimals) and ad count per day and channel, plus the unrounded day total."""
    channels = days.groupBy("date", "channel").agg(
        *alias_expressions(ads="count(*)", exact="sum(spend)")
    )
    return channels.selectExpr(
        "date",
        "channel",
        "ads",
        "bround(exact, 2) AS spend",
        "sum(exact) OVER (PARTITION BY date) AS day_spend",
    )


def campaign_totals(days: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per campaign ID, with its latest name and total account spend."""
    campaigns = days.groupBy("campaign_id").agg(
        *alias_expressions(campaign_name="max_by(campaign_name, struct(date, ad_id))"),
        *sum_columns("spend", "impressions", "clicks"),
    )
    return campaigns.selectExpr("*", CTR, CPC).withColumn(
        "total_spend", spend_by(days).scalar()
    )


def ad_totals(days: DataFrame) -> DataFrame:
    """Aggregate lifetime metrics per ad, with its first ad set and campaign ID and latest labels."""
    labels = "struct(ad_name, campaign_name, channel)"
    ads = days.groupBy("ad_id").agg(
        *alias_expressions(
            filed="min_by(struct(adset_id, adset_name, campaign_id), date)",
            named=f"""coalesce(
                max_by({labels}, IF(ad_name != '', date, NULL)), min_by({labels}, date))""",
        ),
        *sum_columns(*METRIC_COLUMNS),
    )
    return ads.selectExpr(
        "ad_id",
        "named.ad_name",
        "filed.*",
        "named.campaign_name",
        "named.channel",
        *METRIC_COLUMNS,
        CTR,
        CPC,
        CPA,
    )


def hierarchy_totals(ads: DataFrame) -> DataFrame:
    """Roll up ads to ad set, campaign and channel level, computing ratios after aggregation."""
    level = """CASE WHEN grouping(campaign_id) = 1 THEN 'channel'
        WHEN grouping(adset_id) = 1 THEN 'campaign' ELSE 'adset' END"""
    rollup = ads.groupingSets(
        [ADSET_COLUMNS, CAMPAIGN_COLUMNS, ["channel"]], *ADSET_COLUMNS
    ).agg(*alias_expressions(level=level), *sum_columns(*METRIC_COLUMNS))
    return rollup.selectExpr("level", *ADSET_COLUMNS, *METRIC_COLUMNS, CTR, CPC, CPA)


def lifetime_ads(records: DataFrame) -> DataFrame:
    """Return the latest lifetime record per ad, keeping the source-reported `ctr` and `cpc`."""
    source_ratios = (f"{number(name)} AS {name}" for name in ("ctr", "cpc"))
    parsed = parse_insights(records, "seq", "pos", "actions", *source_ratios).filter(
        "ad_id IS NOT NULL"
    )
    return first_per_key(parsed, ["ad_id"], "seq DESC, pos DESC").selectExpr(
        "ad_id",
        *LABEL_COLUMNS,
        "channel",
        *METRIC_COLUMNS,
        "ctr",
        "cpc",
        CPA,
        "actions",
    )


def detect_drift(ads: DataFrame, days: DataFrame) -> DataFrame:
    """Compare each ad's lifetime metrics with its summed daily records and flag mismatches."""
    stored_totals = days.groupBy("ad_id").agg(
        *alias_expressions(
            stored_days="count(*)",
            **{f"stored_{name}": f"sum({name})" for name in METRIC_COLUMNS},
        )
    )
    return (
        ads.join(stored_totals, "ad_id", "left")
        .fillna(0, stored_totals.columns[1:])
        .selectExpr(
            "ad_id",
            "campaign_name",
            "channel",
            *METRIC_COLUMNS,
            "ctr",
            "cpc",
            "cpa",
            "stored_days",
            "stored_spend",
            "spend - stored_spend AS spend_drift",
            f"{' OR '.join(f'{name} != stored_{name}' for name in METRIC_COLUMNS)} AS needs_reload",
        )
    )
