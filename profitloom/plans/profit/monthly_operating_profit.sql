SELECT month, coalesce(sum(revenue), 0) AS gross_revenue, coalesce(sum(fee), 0) AS total_fee,
    coalesce(sum(goods), 0) AS cogs, coalesce(sum(spend), 0) AS ads_spend,
    coalesce(sum(margin), 0) AS gross_margin_amount,
    coalesce(sum(amount) FILTER (join_field IS NULL), 0) AS overhead,
    coalesce(sum(amount) FILTER (join_field IS NOT NULL AND matches = 0), 0) AS unmatched_fee,
    coalesce(sum(amount * (matches - 1)) FILTER (matches > 1), 0) AS overcounted_fee,
    gross_margin_amount - overhead - unmatched_fee + overcounted_fee AS operating_profit
FROM (
    SELECT date_trunc('month', date)::DATE AS month, gross_revenue AS revenue, total_fee AS fee,
        cogs AS goods, ads_spend AS spend, gross_margin_amount AS margin
    FROM {{daily_pnl}}
    UNION ALL BY NAME
    SELECT join_field, amount, coalesce(matches, 0) AS matches,
        if(regexp_full_match(recorded_on, '\d\d/\d\d/\d{4}'),
            date_trunc('month', try_strptime(recorded_on, '%d/%m/%Y'))::DATE, NULL) AS month
    FROM {{keyed_charges}}
    LEFT JOIN (
        SELECT join_field, join_key, count(*) AS matches
        FROM {{order_keys}} JOIN {{order_shop_page}} USING (order_id)
        WHERE channel IS NOT NULL GROUP BY ALL
    ) USING (join_field, join_key)
)
GROUP BY month
