-- uses: product_moves
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id)::INT AS next_rank,
       next_product_id, moves, moves / sum(moves) OVER (PARTITION BY product_id) AS move_share
FROM product_moves QUALIFY next_rank <= 3
