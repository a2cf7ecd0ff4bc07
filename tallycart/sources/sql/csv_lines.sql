-- Every CSV line as a list of fields, with the amount and the time that its layout may hold.
SELECT source, line_id, file_name, line, f, len(f) AS n_fields, f[1] = header AS is_header,
       CASE WHEN regexp_full_match(f[amount_at], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(f[amount_at]) AS DECIMAL(18,2)) END AS amount,
       CASE WHEN regexp_full_match(f[time_at], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(f[time_at] AS TIMESTAMP) END AS ts
FROM (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(rtrim(line, ',') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM (
        SELECT 'activity' AS source, 'LogID' AS header, NULL AS amount_at, 5 AS time_at, * FROM activity_lines
        UNION ALL SELECT 'transactions', 'TransactionID', 6, 7, * FROM transaction_lines
        UNION ALL SELECT 'catalog', 'ProductID', 4, NULL, * FROM catalog_lines
        UNION ALL SELECT 'uploads', 'ProductID', 4, NULL, * FROM catalog_upload_lines
    )
)
