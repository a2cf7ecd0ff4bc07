SELECT source, load_day, count(*) AS rows_before, count(*) FILTER (expired) AS rows_erased,
       count(*) FILTER (is_sale OR NOT expired) AS rows_after,
       count(*) FILTER (user_id IS NULL OR is_sale AND expired) AS anonymous_after,
       count(DISTINCT user_id) FILTER (NOT expired) AS users_after, coalesce(sum(revenue), 0) AS revenue_after
FROM (
    SELECT *, source = 'shop_transactions' AS is_sale,
           user_id IS NOT NULL
           AND max(coalesce(ts::DATE, load_day)) OVER (PARTITION BY user_id) < '2024-03-01' AS expired
    FROM (
        SELECT 'user_activity' AS source, load_day, user_id, activity_ts AS ts, NULL AS revenue FROM user_activity
        UNION ALL SELECT 'shop_transactions', load_day, user_id, transaction_ts, revenue FROM shop_transactions
    )
)
GROUP BY ALL
