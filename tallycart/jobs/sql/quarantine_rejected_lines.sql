-- uses: line_outcomes
SELECT rule_name, line_id, file_name, line, outcome AS reject_reason
FROM line_outcomes WHERE outcome NOT IN ('header', 'admitted')
