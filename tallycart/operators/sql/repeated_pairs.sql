-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, a.n AS baskets_a, b.n AS baskets_b, count(*) AS baskets
FROM counted a JOIN counted b USING (user_id, day)
WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 2
