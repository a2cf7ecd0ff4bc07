-- uses: enrich_products
SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INT AS revenue_rank,
       product_id, product_name, total_revenue, price
FROM enrich_products QUALIFY revenue_rank <= 3
