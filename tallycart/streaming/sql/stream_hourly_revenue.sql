SELECT date_trunc('hour', transaction_ts) AS hour_start, coalesce(category, '') AS category, count(*) AS purchases,
       sum(coalesce(quantity, 0))::BIGINT AS units, sum(revenue) AS total_revenue
FROM shop_transactions WHERE transaction_ts IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
