-- uses: read_activity
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS user_rank, user_id, count(*) AS interactions,
       user_id || chr(9) || count(*) AS report_line
FROM read_activity WHERE n_fields >= 2 GROUP BY user_id QUALIFY user_rank <= 10
