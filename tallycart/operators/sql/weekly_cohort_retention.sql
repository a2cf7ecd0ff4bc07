WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(activity_ts))::DATE AS cohort_week FROM user_activity
          WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL GROUP BY ALL)
), weeks AS (
    SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
           count(DISTINCT user_id) FILTER (NOT is_sale) AS active_users,
           count(DISTINCT user_id) FILTER (is_sale) AS buyers
    FROM (SELECT user_id, activity_ts AS ts, false AS is_sale FROM user_activity
          UNION ALL SELECT user_id, transaction_ts, true FROM shop_transactions)
    JOIN members USING (user_id) WHERE ts >= cohort_week GROUP BY 1, 2, 3
)
SELECT *, active_users / cohort_size AS retention FROM weeks
