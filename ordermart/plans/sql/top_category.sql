-- The category with the highest GMV.
SELECT category, orders, gmv FROM category_report WHERE position = 1 AND NOT is_total
