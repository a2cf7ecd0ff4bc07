WITH delivered AS (
    SELECT *, load_day - ts::DATE AS delay, row_number() OVER (PARTITION BY source, id ORDER BY load_day) = 1 AS is_new
    FROM (SELECT 'user_activity' AS source, load_day, log_id AS id, user_id, product_id, activity_ts AS ts
          FROM user_activity
          UNION ALL
          SELECT 'shop_transactions', load_day, transaction_id, user_id, product_id, transaction_ts
          FROM shop_transactions)
)
SELECT source, load_day, count(*) AS n_rows, count(*) FILTER (is_new) AS new_ids,
       count(*) FILTER (NOT is_new) AS repeated_rows, count(*) - count(user_id) AS null_users,
       count(*) - count(product_id) AS null_products, count(*) - count(ts) AS null_times,
       count(*) FILTER (delay > 0) AS late_rows, max(delay)::INT AS max_delay_days
FROM delivered GROUP BY ALL
