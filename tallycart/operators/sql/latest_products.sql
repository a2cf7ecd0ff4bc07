SELECT product_id, entry_no, coalesce(product_name, '') AS product_name, coalesce(category, '') AS category, price
FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY entry_no DESC) = 1
