-- uses: category_conversion, peak_purchase_hour, top_products_per_category
SELECT category, conversion_rate, c.total_revenue, peak_hour, product_id AS top_product_id,
       b.total_revenue AS top_product_revenue
FROM category_conversion c
FULL JOIN peak_purchase_hour USING (category)
FULL JOIN (SELECT * FROM top_products_per_category WHERE revenue_rank = 1) b USING (category)
