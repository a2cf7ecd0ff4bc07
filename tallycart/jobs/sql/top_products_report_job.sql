-- uses: read_transactions, read_products
SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INT AS revenue_rank,
       product_id, product_name, total_revenue, price
FROM (SELECT product_id, sum(revenue) AS total_revenue FROM read_transactions WHERE revenue IS NOT NULL GROUP BY ALL)
JOIN read_products USING (product_id)
QUALIFY revenue_rank <= 3
