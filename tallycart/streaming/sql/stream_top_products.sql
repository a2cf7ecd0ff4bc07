-- uses: top_products_per_category
SELECT * FROM top_products_per_category
