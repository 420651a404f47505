SELECT join_field, join_key, first(source ORDER BY file_name, row_no) AS channel,
    count(*) AS charges, sum(amount) AS total_fee
FROM {{fee_routing}}
GROUP BY ALL
