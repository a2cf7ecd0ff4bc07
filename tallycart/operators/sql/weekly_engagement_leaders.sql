WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY interactions DESC, user_id) AS place
    FROM (SELECT date_trunc('week', activity_ts)::DATE AS week_start, user_id, count(*) AS interactions
          FROM user_activity WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL GROUP BY ALL)
)
SELECT r.week_start, r.place::INT AS user_rank, r.user_id, r.interactions, p.place AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.user_id = r.user_id AND p.week_start = r.week_start - 7
WHERE r.place <= 10
