-- uses: product_revenue
SELECT product_id, total_revenue, revenue_rank, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (reached - total_revenue) < 80 * whole THEN 'A'
            WHEN 100 * (reached - total_revenue) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS revenue_rank, sum(total_revenue) OVER w AS reached,
             sum(total_revenue) OVER () AS whole
      FROM product_revenue WHERE product_id IS NOT NULL AND total_revenue > 0
      WINDOW w AS (ORDER BY total_revenue DESC, product_id))
