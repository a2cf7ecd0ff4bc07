WITH marked AS (
    SELECT *, coalesce(activity_ts > lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts)
                                     + INTERVAL 30 MINUTES, true) AS opens
    FROM user_activity WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL
)
SELECT user_id, session_no, min(activity_ts) AS session_start, max(activity_ts) AS session_end,
       count(*) AS interactions, count(DISTINCT product_id) AS products,
       count(*) FILTER (activity_type = 'AddToCart') AS carts,
       count(*) FILTER (activity_type = 'Purchase') AS purchase_actions,
       first(product_id ORDER BY activity_ts, product_id) FILTER (product_id IS NOT NULL) AS entry_product_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY activity_ts) AS session_no FROM marked)
GROUP BY user_id, session_no
