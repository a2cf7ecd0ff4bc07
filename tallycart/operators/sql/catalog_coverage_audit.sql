-- uses: product_funnel, latest_products
WITH sold_as AS (
    SELECT DISTINCT product_id, coalesce(category, '') AS category FROM shop_transactions WHERE revenue IS NOT NULL
), findings AS (
    SELECT product_id, 'unlisted' AS finding FROM product_funnel ANTI JOIN latest_products USING (product_id)
    UNION
    SELECT product_id, 'unsold'
    FROM (SELECT product_id FROM product_funnel UNION SELECT product_id FROM latest_products)
    ANTI JOIN sold_as USING (product_id)
    UNION
    SELECT product_id, 'split_category' FROM sold_as GROUP BY product_id HAVING count(*) > 1
    UNION
    SELECT product_id, 'category_mismatch' FROM sold_as s JOIN latest_products p USING (product_id)
    WHERE s.category <> p.category
)
SELECT product_id, finding, coalesce(interactions, 0) AS interactions, coalesce(purchases, 0) AS purchases,
       coalesce(total_revenue, 0) AS total_revenue
FROM findings LEFT JOIN product_funnel USING (product_id) WHERE product_id IS NOT NULL
