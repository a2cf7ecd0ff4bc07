WITH used AS (
    SELECT date_trunc('month', transaction_ts)::DATE AS month, coalesce(category, '') AS category, product_id, quantity,
           revenue, coalesce(product_id IS NOT NULL AND quantity > 0, false) AS regular
    FROM shop_transactions WHERE revenue IS NOT NULL AND transaction_ts IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM used
), products AS (
    SELECT month_start, category, product_id, regular,
           sum(if(month = month_start, revenue, 0)) AS r1, sum(if(month < month_start, revenue, 0)) AS r0,
           sum(if(month = month_start, quantity, 0)) AS q1, sum(if(month < month_start, quantity, 0)) AS q0
    FROM used JOIN months ON month BETWEEN month_start - INTERVAL 1 MONTH AND month_start GROUP BY 1, 2, 3, 4
), effects AS (
    SELECT *, regular AND q0 > 0 AND q1 > 0 AS goes_on, (q1 - q0) * (100 * r0)::HUGEINT AS cents,
           if(goes_on, (sign(cents) * ((2 * abs(cents) + q0) // (2 * q0)))::DECIMAL(34,0) * 0.01, 0) AS volume
    FROM products
)
SELECT month_start, category, sum(r0) AS previous_revenue, sum(r1) AS total_revenue,
       sum(if(regular AND q0 = 0, r1, 0)) AS new_revenue, sum(if(regular AND q1 = 0, r0, 0)) AS lost_revenue,
       sum(volume) AS volume_effect, sum(if(goes_on, r1 - r0 - volume, 0)) AS price_effect,
       sum(if(regular, 0, r1 - r0)) AS other_change
FROM effects GROUP BY 1, 2
