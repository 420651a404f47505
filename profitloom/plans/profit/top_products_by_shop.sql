SELECT month, channel, shop_page,
    (row_number() OVER (PARTITION BY month, channel, shop_page
        ORDER BY gross_margin_amount DESC, sku))::INT AS position,
    sku, quantity, revenue, gross_margin_amount
FROM (
    SELECT date_trunc('month', date)::DATE AS month, channel, shop_page, sku,
        sum(quantity) AS quantity, sum(revenue) AS revenue,
        round_even(round(100 * sum(gross_margin_amount), 4), 0) / 100 AS gross_margin_amount
    FROM {{product_pnl}} WHERE date IS NOT NULL AND sku <> '' GROUP BY ALL
)
QUALIFY position <= 10
