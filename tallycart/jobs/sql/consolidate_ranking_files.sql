WITH pieces AS (
    SELECT file_name, line_id, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS piece
    FROM ranking_lines WHERE starts_with(file_name, 'part-')
), documents AS (
    SELECT file_name, line_id, TRY_CAST(piece[1] AS JSON) AS label, TRY_CAST(piece[2] AS JSON) AS entry FROM pieces
), records AS (
    SELECT file_name, line_id, label ->> '$' AS category, entry ->> '$[0]' AS product_name,
           TRY_CAST(entry ->> '$[1]' AS DECIMAL(18,2)) AS total_revenue,
           TRY_CAST(entry ->> '$[2]' AS DECIMAL(18,2)) AS price
    FROM documents
    WHERE json_type(label) = 'VARCHAR' AND json_array_length(entry) = 3 AND json_type(entry, '$[0]') = 'VARCHAR'
      AND json_type(entry, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(entry, '$[2]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_no, category, product_name, total_revenue, price
FROM records WHERE total_revenue IS NOT NULL AND price IS NOT NULL
