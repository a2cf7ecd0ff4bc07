SELECT DISTINCT log_id, user_id, activity_type, product_id, activity_ts FROM user_activity
