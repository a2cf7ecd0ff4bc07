-- uses: latest_products
WITH browses AS (
    SELECT user_id, product_id, min(activity_ts) AS browse_ts FROM user_activity
    WHERE activity_type = 'Browse' AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
    GROUP BY ALL
), carts AS (
    SELECT b.*, (SELECT min(activity_ts) FROM user_activity a
                 WHERE a.user_id = b.user_id AND a.product_id = b.product_id
                   AND activity_type = 'AddToCart' AND activity_ts >= browse_ts) AS cart_ts
    FROM browses b
), totals AS (
    SELECT coalesce(p.category, '') AS category, count(*) AS browsed, count(cart_ts) AS carted,
           count(*) FILTER (EXISTS (SELECT 1 FROM shop_transactions t
                                    WHERE t.user_id = c.user_id AND t.product_id = c.product_id
                                      AND transaction_ts >= cart_ts)) AS bought
    FROM carts c LEFT JOIN latest_products p USING (product_id) GROUP BY 1
)
SELECT *, carted / browsed AS cart_rate, coalesce(bought / nullif(carted, 0), 0) AS buy_rate FROM totals
