WITH days AS (
    SELECT date, channel, shop_page, sum(total_fee) AS recorded_fee,
        sum(before_refund_recorded) AS revenue_recorded,
        sum(before_refund - before_refund_recorded) AS revenue_unrecorded
    FROM {{current_orders}} JOIN {{order_fees}} USING (order_id)
    WHERE date IS NOT NULL AND channel IN ('shopee', 'tiktokshop', 'lazada')
    GROUP BY ALL
), rated AS (
    SELECT d.*,
        if(sum(w.revenue_recorded) > 0, sum(w.recorded_fee) / sum(w.revenue_recorded), NULL) AS fee_rate
    FROM days d JOIN days w ON w.channel = d.channel AND w.shop_page = d.shop_page
        AND w.date BETWEEN d.date - 29 AND d.date
    GROUP BY ALL
)
SELECT *, coalesce(fee_rate * revenue_unrecorded, 0) AS estimated_fee,
    recorded_fee + estimated_fee AS expected_fee
FROM rated
