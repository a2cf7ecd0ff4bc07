-- uses: read_activity, read_transactions
SELECT coalesce(category, '') AS category, coalesce(sum(seen), 0)::BIGINT AS interactions,
       coalesce(sum(sold), 0)::BIGINT AS purchases, coalesce(sum(sold) / sum(seen), 0) AS conversion_rate,
       coalesce(sum(revenue), 0) AS total_revenue
FROM (SELECT product_id, count(*) AS seen FROM read_activity WHERE n_fields >= 4 GROUP BY ALL)
FULL JOIN (SELECT product_id, max(category) AS category, count(*) AS sold, sum(revenue) AS revenue
           FROM read_transactions WHERE revenue IS NOT NULL GROUP BY ALL) USING (product_id)
GROUP BY 1
