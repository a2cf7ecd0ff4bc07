WITH sales AS (SELECT * FROM shop_transactions WHERE revenue IS NOT NULL AND transaction_ts IS NOT NULL),
owners AS (SELECT product_id, max(category) AS category FROM sales GROUP BY ALL),
daily AS (
    SELECT coalesce(category, '') AS category, report_date, sum(seen)::BIGINT AS interactions,
           sum(1 - seen)::BIGINT AS purchases
    FROM (SELECT product_id, activity_ts::DATE AS report_date, 1 AS seen FROM user_activity WHERE activity_ts IS NOT NULL
          UNION ALL SELECT product_id, transaction_ts::DATE, 0 FROM sales) e
    LEFT JOIN owners o ON e.product_id IS NOT DISTINCT FROM o.product_id
    GROUP BY 1, 2
)
SELECT *, coalesce(purchases / nullif(interactions, 0), 0) AS conversion_rate,
       coalesce(sum(purchases) OVER w / nullif(sum(interactions) OVER w, 0), 0) AS rate_7d
FROM daily
WINDOW w AS (PARTITION BY category ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
