-- uses: category_hour_counts
SELECT category, hour_of_day AS peak_hour, purchases FROM category_hour_counts
QUALIFY row_number() OVER (PARTITION BY category ORDER BY purchases DESC, hour_of_day) = 1
