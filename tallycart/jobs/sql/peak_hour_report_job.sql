-- uses: read_transactions
SELECT *, category || chr(9) || 'Most Popular Hour: ' || peak_hour || ' with ' || purchases || ' purchases' AS report_line
FROM (SELECT category, hour(transaction_ts)::INT AS peak_hour, count(*) AS purchases
      FROM read_transactions WHERE n_fields = 7 AND transaction_ts IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY purchases DESC, peak_hour) = 1
