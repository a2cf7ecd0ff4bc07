-- uses: peak_purchase_hour
SELECT * FROM peak_purchase_hour
