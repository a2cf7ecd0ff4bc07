SELECT coalesce(a.product_id, t.product_id) AS product_id, coalesce(category, '') AS category,
       coalesce(seen, 0) AS interactions, coalesce(sold, 0) AS purchases, coalesce(revenue, 0) AS total_revenue
FROM (SELECT product_id, count(*) AS seen FROM user_activity GROUP BY ALL) a
FULL JOIN (SELECT product_id, max(category) AS category, count(*) AS sold, sum(revenue) AS revenue
           FROM shop_transactions WHERE revenue IS NOT NULL GROUP BY ALL) t
ON a.product_id IS NOT DISTINCT FROM t.product_id
