-- uses: current_transactions
SELECT product_id, count(*) AS purchases, sum(revenue) AS total_revenue, sum(revenue)::DOUBLE / count(*) AS avg_revenue
FROM current_transactions WHERE revenue IS NOT NULL GROUP BY ALL
