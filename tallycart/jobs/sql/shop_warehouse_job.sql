-- uses: read_activity, read_transactions, read_products
SELECT date_trunc('month', ts)::DATE AS month_start, coalesce(category, '') AS category, price IS NOT NULL AS listed,
       count(*) - count(revenue) AS interactions, count(revenue) AS purchases, count(DISTINCT user_id) AS users,
       count(DISTINCT product_id) AS products, coalesce(sum(revenue), 0) AS total_revenue
FROM (
    SELECT user_id, product_id, activity_ts AS ts, NULL AS revenue FROM read_activity WHERE n_fields >= 4
    UNION ALL SELECT user_id, product_id, transaction_ts, revenue FROM read_transactions WHERE revenue IS NOT NULL
) LEFT JOIN read_products USING (product_id)
GROUP BY ALL
