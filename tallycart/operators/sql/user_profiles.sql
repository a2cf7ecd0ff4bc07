WITH sales AS (SELECT * FROM shop_transactions WHERE revenue IS NOT NULL AND user_id IS NOT NULL),
seen AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (activity_type = 'Browse') AS n_browses,
           count(*) FILTER (activity_type = 'AddToCart') AS n_carts, count(DISTINCT product_id) AS n_products,
           max(activity_ts) AS last_seen
    FROM user_activity WHERE user_id IS NOT NULL GROUP BY ALL
), spent AS (SELECT user_id, count(*) AS n_sales, sum(revenue) AS revenue FROM sales GROUP BY ALL),
hours AS (
    SELECT user_id, hour(transaction_ts)::INT AS peak_hour FROM sales WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, peak_hour) = 1
), favourites AS (
    SELECT user_id, coalesce(category, '') AS top_category FROM sales GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(revenue) DESC, top_category) = 1
)
SELECT user_id, coalesce(n, 0) AS interactions, coalesce(n_browses, 0) AS browses, coalesce(n_carts, 0) AS carts,
       coalesce(n_products, 0) AS products_seen, coalesce(n_sales, 0) AS purchases,
       coalesce(revenue, 0) AS total_revenue, last_seen, peak_hour, top_category
FROM seen FULL JOIN spent USING (user_id) LEFT JOIN hours USING (user_id) LEFT JOIN favourites USING (user_id)
