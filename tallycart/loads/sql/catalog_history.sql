WITH daily AS (
    SELECT product_id, load_day, coalesce(product_name, '') AS product_name, coalesce(category, '') AS category, price
    FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id, load_day ORDER BY entry_no DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY (product_name, category, price)
        IS DISTINCT FROM lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY load_day)
)
SELECT product_id, (row_number() OVER w)::INT AS version_no, product_name, category, price,
       load_day AS valid_from, lead(load_day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY load_day)
