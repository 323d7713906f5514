-- Per seller and field, the orders whose latest version has no value there.
SELECT seller_id, field_name, count(*) FILTER (is_missing) AS defaulted, count(*) AS orders, defaulted / orders AS share
FROM (
    SELECT seller_id, COLUMNS('_name$|_city$|category|quantity|unit_price|total_amount|status') IS NULL
    FROM ranked_versions
    WHERE recency = 1 AND order_id IS NOT NULL
)
UNPIVOT (is_missing FOR field_name IN (COLUMNS(* EXCLUDE (seller_id))))
GROUP BY seller_id, field_name
HAVING defaulted > 0
