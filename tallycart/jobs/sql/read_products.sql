-- uses: csv_lines
SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, amount AS price
FROM csv_lines WHERE source = 'catalog' AND NOT is_header
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_id DESC) = 1
