WITH cells AS (
    SELECT coalesce(category, '') AS category, isodow(transaction_ts) AS weekday_no, hour(transaction_ts) AS hour_of_day,
           count(*) AS sold, sum(revenue) AS revenue
    FROM shop_transactions WHERE transaction_ts IS NOT NULL GROUP BY 1, 2, 3
), grid AS (
    SELECT *, unnest(range(24)) AS hour_of_day
    FROM (SELECT category, unnest(range(1, 8)) AS weekday_no FROM (SELECT DISTINCT category FROM cells))
)
SELECT category, weekday_no::INT AS weekday_no, hour_of_day::INT AS hour_of_day, coalesce(sold, 0) AS purchases,
       coalesce(revenue, 0) AS total_revenue,
       coalesce(sold, 0) / sum(sold) OVER (PARTITION BY category) AS purchase_share
FROM grid LEFT JOIN cells USING (category, weekday_no, hour_of_day)
