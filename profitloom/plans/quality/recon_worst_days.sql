SELECT date, (row_number() OVER (ORDER BY abs(diff_net) DESC, date DESC))::INT AS day_rank, diff_net
FROM {{recon_daily_net}}
QUALIFY day_rank <= 3
