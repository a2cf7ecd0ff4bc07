SELECT * FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_day DESC) = 1
