-- uses: line_outcomes
SELECT rule_name, file_name, outcome, count(*) AS n_lines FROM line_outcomes GROUP BY ALL
