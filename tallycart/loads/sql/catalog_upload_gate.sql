-- uses: csv_lines
SELECT file_name, count(*) FILTER (NOT is_header) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line, NOT bool_or(is_bad) AS accepted
FROM (SELECT *, NOT is_header AND amount IS NULL AS is_bad,
             row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM csv_lines WHERE source = 'uploads')
GROUP BY ALL
