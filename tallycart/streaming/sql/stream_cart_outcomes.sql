-- uses: cart_outcomes
SELECT * FROM cart_outcomes
