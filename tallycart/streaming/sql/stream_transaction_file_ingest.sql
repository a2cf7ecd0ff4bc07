-- uses: csv_lines
SELECT file_name, count(amount) AS admitted, count(*) - count(amount) AS quarantined,
       count(amount) FILTER (ts IS NULL) AS untimed, coalesce(sum(amount), 0) AS total_revenue
FROM csv_lines WHERE source = 'transactions' AND NOT is_header GROUP BY ALL
