SELECT coalesce(category, '') AS category, hour(transaction_ts)::INT AS hour_of_day, count(*) AS purchases
FROM shop_transactions WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
