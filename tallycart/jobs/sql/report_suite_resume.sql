-- uses: engagement_report_job, conversion_report_job, peak_hour_report_job, top_products_report_job
SELECT 'engagement' AS report, user_rank::BIGINT AS line_no, user_id AS label, interactions::DECIMAL(38,2) AS measure
FROM engagement_report_job
UNION ALL
SELECT 'conversion', row_number() OVER (ORDER BY category), category, total_revenue FROM conversion_report_job
UNION ALL
SELECT 'peak_hour', row_number() OVER (ORDER BY category), category, purchases FROM peak_hour_report_job
UNION ALL
SELECT 'top_products', row_number() OVER (ORDER BY category, revenue_rank), category, total_revenue
FROM top_products_report_job
