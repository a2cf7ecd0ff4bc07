-- uses: current_transactions
WITH kept AS (SELECT * FROM current_transactions WHERE product_id IS NOT NULL AND revenue > 0),
medians AS (
    SELECT product_id, revenue AS median_revenue FROM kept
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY revenue) = ceil(count(*) OVER (PARTITION BY product_id) / 2)
)
SELECT transaction_id, product_id, quantity, revenue, median_revenue, revenue::DOUBLE / median_revenue::DOUBLE AS ratio
FROM kept JOIN medians USING (product_id) WHERE revenue > 10 * median_revenue::DECIMAL(38,2)
