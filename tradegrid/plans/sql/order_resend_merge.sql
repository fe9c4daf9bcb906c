-- uses: merged_orders
SELECT * FROM merged_orders
