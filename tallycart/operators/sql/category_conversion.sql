-- uses: product_funnel
SELECT category, sum(interactions)::BIGINT AS interactions, sum(purchases)::BIGINT AS purchases,
       coalesce(sum(purchases) / nullif(sum(interactions), 0), 0) AS conversion_rate,
       sum(total_revenue) AS total_revenue
FROM product_funnel GROUP BY ALL
