-- The final dimensions, each row with the first run from which on it has stood unchanged.
SELECT *, CASE WHEN to_json(third) NOT IN (SELECT to_json(second) FROM early_dimension_rows AS second) THEN 3
               WHEN to_json(third) NOT IN (SELECT to_json(first) FROM dimension_rows AS first) THEN 2
               ELSE 1 END AS changed_in_run
FROM combined_dimension_rows AS third
