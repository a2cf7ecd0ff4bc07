-- uses: product_revenue, latest_products
SELECT product_id, product_name, category, price, total_revenue
FROM product_revenue JOIN latest_products USING (product_id)
