SELECT *, min(load_day) OVER (PARTITION BY transaction_id) AS first_load_day
FROM shop_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_day DESC) = 1
