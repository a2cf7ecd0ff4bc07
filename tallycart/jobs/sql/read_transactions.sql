-- uses: csv_lines
SELECT f[1] AS transaction_id, coalesce(f[2], '') AS user_id, coalesce(f[3], '') AS category,
       coalesce(f[4], '') AS product_id,
       CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(f[5] AS INT) END AS quantity,
       amount AS revenue, ts AS transaction_ts, n_fields::INT AS n_fields
FROM csv_lines WHERE source = 'transactions' AND NOT is_header
