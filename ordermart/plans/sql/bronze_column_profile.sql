-- Nulls, blanks, distinct values, extremes and the most common value of each column.
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows, count(value) AS distinct_values,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_rows,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM (
    SELECT column_name, value, count(is_row) AS n
    FROM (SELECT * EXCLUDE (quantity, unit_price, total_amount) FROM profiled_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    GROUP BY ALL
)
GROUP BY column_name
UNION ALL
SELECT column_name, count(is_row) - count(value), count(DISTINCT value), NULL, NULL, NULL, NULL, min(value), max(value)
FROM (SELECT is_row, quantity::DOUBLE AS quantity, unit_price, total_amount FROM profiled_rows)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, unit_price, total_amount))
GROUP BY column_name
