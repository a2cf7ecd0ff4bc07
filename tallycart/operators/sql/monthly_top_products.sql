-- uses: latest_products
WITH monthly AS (
    SELECT date_trunc('month', transaction_ts)::DATE AS month_start, p.category, product_id, sum(revenue) AS revenue
    FROM shop_transactions JOIN latest_products p USING (product_id)
    WHERE revenue IS NOT NULL AND transaction_ts IS NOT NULL GROUP BY ALL
)
SELECT m.month_start, m.category,
       row_number() OVER (PARTITION BY m.month_start, m.category ORDER BY m.revenue DESC, m.product_id)::INT
           AS revenue_rank,
       m.product_id, m.revenue AS total_revenue, b.revenue AS previous_revenue
FROM monthly m LEFT JOIN monthly b ON b.product_id = m.product_id AND b.month_start + INTERVAL 1 MONTH = m.month_start
QUALIFY revenue_rank <= 3
