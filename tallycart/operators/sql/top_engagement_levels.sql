-- uses: user_activity_counts
SELECT row_number() OVER (ORDER BY interactions DESC)::INT AS level_rank, min(user_id) AS user_id, interactions
FROM user_activity_counts GROUP BY interactions QUALIFY level_rank <= 10
