SELECT user_id, count(*) AS n_events, max(rate) AS peak_rate,
       first(activity_ts ORDER BY rate DESC, activity_ts) AS peak_ts
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(activity_ts)
                               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
      FROM (SELECT DISTINCT log_id, user_id, activity_ts FROM user_activity
            WHERE log_id IS NOT NULL AND user_id IS NOT NULL AND activity_ts IS NOT NULL))
GROUP BY ALL
