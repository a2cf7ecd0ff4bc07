SELECT c.*, transaction_id, transaction_ts AS purchase_ts
FROM (SELECT DISTINCT user_id, product_id, activity_ts AS cart_ts FROM user_activity
      WHERE activity_type = 'AddToCart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL) c
LEFT JOIN shop_transactions t ON t.user_id = c.user_id AND t.product_id = c.product_id
                             AND transaction_ts BETWEEN cart_ts AND cart_ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY c.user_id, c.product_id, cart_ts ORDER BY transaction_ts, transaction_id) = 1
