-- uses: csv_lines
SELECT rule_name, line_id, file_name, line,
       CASE WHEN is_header THEN 'header'
            WHEN n_fields < fewest OR (rule_name = 'peak_hour' AND n_fields > fewest) THEN 'field_count'
            WHEN rule_name = 'revenue' AND amount IS NULL THEN 'bad_revenue'
            WHEN rule_name = 'peak_hour' AND ts IS NULL THEN 'bad_timestamp'
            ELSE 'admitted' END AS outcome
FROM csv_lines
JOIN (VALUES ('activity', 'engagement', 2), ('activity', 'interaction', 4),
             ('transactions', 'revenue', 6), ('transactions', 'peak_hour', 7)) rules(source, rule_name, fewest)
USING (source)
