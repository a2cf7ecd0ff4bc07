WITH user_days AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, activity_ts::DATE AS day FROM user_activity
          WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL)
)
SELECT activity_date, count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_users,
       count(DISTINCT user_id) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS activity_date FROM user_days)
JOIN user_days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
