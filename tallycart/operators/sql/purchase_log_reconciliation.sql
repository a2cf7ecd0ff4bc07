-- uses: current_transactions
SELECT user_id, product_id, purchase_date, coalesce(in_log, 0) AS logged, coalesce(in_till, 0) AS booked,
       CASE WHEN in_till IS NULL THEN 'log_only' WHEN in_log IS NULL THEN 'transaction_only'
            ELSE 'count_differs' END AS status
FROM (SELECT user_id, product_id, activity_ts::DATE AS purchase_date, count(DISTINCT log_id) AS in_log
      FROM user_activity WHERE activity_type = 'Purchase' GROUP BY ALL)
FULL JOIN (SELECT user_id, product_id, transaction_ts::DATE AS purchase_date, count(*) AS in_till
           FROM current_transactions GROUP BY ALL) USING (user_id, product_id, purchase_date)
WHERE in_log IS DISTINCT FROM in_till AND user_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
