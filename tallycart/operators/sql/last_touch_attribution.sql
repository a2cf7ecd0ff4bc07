-- uses: current_transactions
SELECT transaction_id, revenue, count(DISTINCT log_id) AS touches,
       first(log_id ORDER BY activity_ts DESC, log_id DESC) AS touch_log_id, max(activity_ts) AS touch_ts,
       (epoch_us(transaction_ts) - epoch_us(max(activity_ts))) // 1000000 AS seconds_to_purchase
FROM current_transactions t
LEFT JOIN (SELECT * FROM user_activity WHERE activity_type = 'Browse') a
       ON a.user_id = t.user_id AND a.product_id = t.product_id AND activity_ts <= transaction_ts
GROUP BY transaction_id, revenue, transaction_ts
