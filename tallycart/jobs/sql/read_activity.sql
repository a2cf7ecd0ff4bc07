-- uses: csv_lines
SELECT f[1] AS log_id, coalesce(f[2], '') AS user_id, coalesce(f[3], '') AS activity_type,
       coalesce(f[4], '') AS product_id, ts AS activity_ts, n_fields::INT AS n_fields
FROM csv_lines WHERE source = 'activity' AND NOT is_header
