WITH prices AS (
    SELECT product_id, load_day AS change_day, lag(price) OVER (PARTITION BY product_id ORDER BY load_day) AS old_price,
           price AS new_price
    FROM (SELECT product_id, load_day, arg_max(price, entry_no) AS price FROM product_catalog GROUP BY ALL)
    QUALIFY old_price IS DISTINCT FROM new_price
), changes AS (
    SELECT *, least(change_day - lag(change_day) OVER w, 14)::INT AS days_before,
           least(lead(change_day) OVER w - change_day, 14)::INT AS days_after
    FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY change_day) QUALIFY old_price IS NOT NULL
), events AS (
    SELECT product_id, activity_ts::DATE AS day, 1 AS seen, NULL AS revenue FROM user_activity
    UNION ALL SELECT product_id, transaction_ts::DATE, NULL, revenue FROM shop_transactions
), periods AS (
    SELECT changes.*,
           count(seen) FILTER (day < change_day) AS interactions_before,
           count(seen) FILTER (day >= change_day) AS interactions_after,
           count(revenue) FILTER (day < change_day) AS purchases_before,
           count(revenue) FILTER (day >= change_day) AS purchases_after,
           coalesce(sum(revenue) FILTER (day < change_day), 0) AS revenue_before,
           coalesce(sum(revenue) FILTER (day >= change_day), 0) AS revenue_after
    FROM changes LEFT JOIN events
    ON events.product_id = changes.product_id AND day >= change_day - days_before AND day < change_day + days_after
    GROUP BY ALL
)
SELECT *, coalesce(purchases_before / nullif(interactions_before, 0), 0) AS conversion_before,
       coalesce(purchases_after / nullif(interactions_after, 0), 0) AS conversion_after
FROM periods
