SELECT channel, coalesce(shop_page, '') AS shop_page, coalesce(revenue, 0) AS gross_revenue,
    CASE WHEN revenue IS NULL THEN 'unassigned' WHEN sum(revenue) OVER pages > 0 THEN 'revenue'
        ELSE 'equal' END AS basis,
    spend * if(basis = 'revenue', revenue / sum(revenue) OVER pages, 1 / count(*) OVER pages)
        AS ads_spend
FROM {{ad_spend_by_channel}} LEFT JOIN {{shop_revenue}} USING (channel)
WHERE spend <> 0
WINDOW pages AS (PARTITION BY channel)
