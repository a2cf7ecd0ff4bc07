SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, product_id)::INT AS product_rank,
       product_id, count(*) AS interactions
FROM (SELECT product_id, time_bucket(INTERVAL 6 HOURS, activity_ts) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM user_activity WHERE product_id IS NOT NULL AND activity_ts IS NOT NULL)
GROUP BY period_start, product_id QUALIFY product_rank <= 10
