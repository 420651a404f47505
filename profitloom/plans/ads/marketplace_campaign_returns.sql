WITH lines AS (
    SELECT shop_name, date, nullif(fields[2], '') AS campaign,
        regexp_extract(fields[list_position(header, 'Lượt hiển thị')], '^\d{1,18}$') AS shown,
        regexp_extract(fields[list_position(header, 'Lượt nhấp')], '^\d{1,18}$') AS clicked,
        fields[list_position(header, 'Doanh thu')] AS earned,
        fields[list_position(header, 'Chi phí')] AS cost
    FROM {{ad_report_records}}
    WHERE path IN (
        SELECT first(path ORDER BY spend_before_vat DESC, path)
        FROM {{ad_report_spend_vat}} GROUP BY shop_name, date
    )
)
SELECT shop_name, campaign, count(DISTINCT date) AS days,
    coalesce(sum(try_cast(shown AS BIGINT)), 0)::BIGINT AS impressions,
    coalesce(sum(try_cast(clicked AS BIGINT)), 0)::BIGINT AS clicks,
    sum(coalesce(try_cast(earned AS DECIMAL(19, 4)), 0))::DOUBLE AS ad_revenue,
    sum(coalesce(try_cast(cost AS DECIMAL(19, 4)), 0))::DOUBLE * 1.08 AS spend,
    ad_revenue / nullif(spend, 0) AS roas
FROM lines
GROUP BY shop_name, campaign
