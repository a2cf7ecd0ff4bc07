-- uses: read_products, catalog_upload_gate
WITH uploaded AS (
    SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, amount AS price
    FROM csv_lines JOIN catalog_upload_gate USING (file_name) WHERE source = 'uploads' AND accepted AND NOT is_header
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_id DESC) = 1
)
SELECT u.*, CASE WHEN s.product_id IS NULL THEN 'inserted'
                 WHEN u.product_name = s.product_name AND u.category = s.category AND u.price = s.price THEN 'unchanged'
                 ELSE 'updated' END AS status
FROM uploaded u LEFT JOIN read_products s ON u.product_id = s.product_id
UNION ALL
SELECT *, 'unchanged' FROM read_products ANTI JOIN uploaded USING (product_id)
