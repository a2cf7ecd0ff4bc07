-- uses: current_transactions
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (SELECT user_id, max(transaction_ts)::DATE AS last_purchase_date, count(*) AS purchases,
             sum(revenue) AS total_revenue
      FROM current_transactions WHERE user_id IS NOT NULL AND revenue IS NOT NULL AND transaction_ts IS NOT NULL
      GROUP BY ALL)
