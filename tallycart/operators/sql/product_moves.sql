SELECT product_id, next_product_id, count(*) AS moves
FROM (SELECT product_id, activity_ts, lead(product_id) OVER w AS next_product_id, lead(activity_ts) OVER w AS next_ts
      FROM user_activity
      WHERE activity_type = 'Browse' AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY activity_ts, log_id, product_id))
WHERE next_product_id <> product_id AND next_ts <= activity_ts + INTERVAL 30 MINUTES
GROUP BY ALL
