-- uses: read_transactions, read_products
SELECT category, product_name,
       min(place) FILTER (is_old) AS old_rank, arg_min(total, place) FILTER (is_old) AS old_revenue,
       min(place) FILTER (NOT is_old) AS new_rank, arg_min(total, place) FILTER (NOT is_old) AS new_revenue,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN old_rank <> new_rank THEN 'moved' ELSE 'stayed' END AS status
FROM (
    SELECT *, row_number() OVER (PARTITION BY is_old, category ORDER BY total DESC, product_id)::INT AS place
    FROM (
        SELECT is_old, product_id, sum(revenue) AS total
        FROM read_transactions, (VALUES (true), (false)) editions(is_old)
        WHERE revenue IS NOT NULL AND (NOT is_old OR transaction_ts < '2024-04-01') GROUP BY ALL
    ) JOIN read_products USING (product_id)
    QUALIFY place <= 3
)
GROUP BY 1, 2
