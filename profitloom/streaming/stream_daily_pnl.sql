SELECT * FROM {{daily_pnl}}
