-- uses: latest_products
SELECT category, row_number() OVER (PARTITION BY category ORDER BY interactions DESC, user_id)::INT AS user_rank,
       user_id, interactions
FROM (SELECT coalesce(category, '') AS category, user_id, count(*) AS interactions
      FROM user_activity LEFT JOIN latest_products USING (product_id) WHERE user_id IS NOT NULL GROUP BY 1, 2)
QUALIFY user_rank <= 10
