WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, product_id FROM user_activity WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING 3 * count(*) >= a.size + b.size
