-- uses: repeated_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM repeated_pairs WHERE 20 * baskets >= baskets_a AND 20 * baskets >= baskets_b
), reach AS (
    SELECT DISTINCT product_id, product_id AS reached FROM basket_items
    UNION
    SELECT target, reached FROM reach JOIN links ON source = product_id WHERE reached < target
)
SELECT product_id, min(reached) AS family_id, count(*) OVER (PARTITION BY min(reached)) AS family_size
FROM reach GROUP BY product_id
