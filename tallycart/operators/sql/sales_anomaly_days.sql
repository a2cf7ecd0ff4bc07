WITH sold AS (
    SELECT coalesce(category, '') AS category, transaction_ts::DATE AS sale_date, count(*) AS n
    FROM shop_transactions WHERE transaction_ts IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category, sale_date, coalesce(n, 0) AS purchases,
           list(coalesce(n, 0)) OVER (
               PARTITION BY category, dayofweek(sale_date) ORDER BY sale_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM (SELECT DISTINCT category FROM sold)
    CROSS JOIN (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
                FROM sold)
    LEFT JOIN sold USING (category, sale_date)
)
SELECT category, sale_date, purchases, list_sort(earlier)[3] AS expected,
       (purchases - expected) / sqrt(expected + 1) AS score, if(score > 0, 'spike', 'drop') AS direction
FROM calendar WHERE len(earlier) = 5 AND (purchases - expected) * (purchases - expected) > 9 * (expected + 1)
