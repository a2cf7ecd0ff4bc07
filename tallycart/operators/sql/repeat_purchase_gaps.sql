SELECT category, count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS n_gaps, list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
       list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10] AS p90_gap_days
FROM (SELECT *, (day - lag(day) OVER (PARTITION BY category, user_id ORDER BY day))::INT AS gap
      FROM (SELECT DISTINCT coalesce(category, '') AS category, user_id, transaction_ts::DATE AS day
            FROM shop_transactions WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL))
GROUP BY ALL
