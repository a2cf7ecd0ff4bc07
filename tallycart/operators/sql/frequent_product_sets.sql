-- uses: basket_items
WITH RECURSIVE subsets AS (
    SELECT user_id, day, [product_id] AS ids FROM basket_items
    UNION ALL
    SELECT user_id, day, list_append(ids, product_id) AS grown FROM subsets JOIN basket_items USING (user_id, day)
    WHERE product_id > ids[-1] QUALIFY count(*) OVER (PARTITION BY grown) >= 3
), frequent AS (SELECT ids, count(*) AS baskets FROM subsets WHERE len(ids) >= 2 GROUP BY ALL)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets,
       NOT EXISTS (SELECT 1 FROM frequent g WHERE len(g.ids) > len(f.ids) AND list_has_all(g.ids, f.ids)) AS is_maximal
FROM frequent f
