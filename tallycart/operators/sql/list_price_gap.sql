-- uses: current_transactions
SELECT transaction_id, t.product_id, revenue, price AS list_price, quantity * price::DECIMAL(38,2) AS list_value,
       quantity * price::DECIMAL(38,2) - revenue AS price_gap
FROM current_transactions t
LEFT JOIN product_catalog c ON c.product_id = t.product_id AND c.load_day <= transaction_ts::DATE
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY c.load_day DESC, entry_no DESC) = 1
