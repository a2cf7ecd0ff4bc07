SELECT user_id, count(*) AS interactions FROM user_activity GROUP BY ALL
