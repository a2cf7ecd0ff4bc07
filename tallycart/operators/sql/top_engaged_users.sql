-- uses: user_activity_counts
SELECT row_number() OVER (ORDER BY interactions DESC, user_id NULLS LAST)::INT AS user_rank, user_id, interactions
FROM user_activity_counts QUALIFY user_rank <= 10
