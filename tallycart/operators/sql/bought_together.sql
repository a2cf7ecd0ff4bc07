-- uses: repeated_pairs
SELECT product_a, product_b, baskets, baskets / baskets_a AS confidence_ab, baskets / baskets_b AS confidence_ba,
       baskets * (SELECT count(DISTINCT (user_id, day)) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM repeated_pairs
