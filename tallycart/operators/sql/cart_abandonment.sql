-- uses: cart_outcomes, latest_products
SELECT product_id, carts, abandoned, abandoned / carts AS abandon_rate,
       abandoned * price::DECIMAL(38,2) AS abandoned_value
FROM (SELECT product_id, count(*) AS carts, count(*) - count(transaction_id) AS abandoned FROM cart_outcomes
      WHERE cart_ts + INTERVAL 24 HOURS <= (SELECT max(transaction_ts) FROM shop_transactions) GROUP BY ALL)
LEFT JOIN latest_products USING (product_id)
