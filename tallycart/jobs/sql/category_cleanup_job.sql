-- uses: latest_products
WITH mapping AS (
    SELECT category,
           first(category) OVER (
               PARTITION BY nfc_normalize(lower(trim(category, ' '))) ORDER BY count(*) DESC, category
           ) AS standard
    FROM (SELECT category FROM shop_transactions UNION ALL SELECT category FROM latest_products)
    WHERE trim(category, ' ') <> '' GROUP BY category
)
SELECT sale.category AS raw_category, coalesce(own.standard, listed.standard, '') AS clean_category,
       count(*) AS n_rows, coalesce(sum(revenue), 0) AS total_revenue
FROM shop_transactions sale
LEFT JOIN latest_products product USING (product_id)
LEFT JOIN mapping own ON own.category = sale.category
LEFT JOIN mapping listed ON listed.category = product.category
GROUP BY ALL
