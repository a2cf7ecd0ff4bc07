SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month_start) + 1] AS grain,
       category, month_start, count(*) AS purchases, sum(coalesce(quantity, 0))::BIGINT AS units,
       count(DISTINCT user_id) AS buyers, sum(revenue) AS total_revenue
FROM (SELECT coalesce(category, '') AS category, date_trunc('month', transaction_ts)::DATE AS month_start,
             quantity, user_id, revenue
      FROM shop_transactions WHERE revenue IS NOT NULL AND transaction_ts IS NOT NULL)
GROUP BY CUBE (category, month_start) HAVING count(*) > 0
