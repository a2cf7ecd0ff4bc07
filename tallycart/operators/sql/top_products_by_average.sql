-- uses: product_revenue, latest_products
SELECT category, row_number() OVER (PARTITION BY category ORDER BY mean_cents DESC, product_id)::INT AS average_rank,
       product_id, product_name, purchases, avg_revenue
FROM (SELECT *, (100 * total_revenue)::HUGEINT / purchases AS mean_cents FROM product_revenue)
JOIN latest_products USING (product_id) QUALIFY average_rank <= 3
