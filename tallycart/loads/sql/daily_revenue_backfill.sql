SELECT transaction_ts::DATE AS sale_date, coalesce(category, '') AS category, count(*) AS purchases,
       sum(revenue) AS total_revenue, count(*) FILTER (load_day > transaction_ts::DATE) AS late_purchases,
       max(load_day) AS last_load_day
FROM shop_transactions WHERE transaction_ts IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
