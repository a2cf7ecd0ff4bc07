-- uses: category_conversion
SELECT * FROM category_conversion
