-- Each message with the shape of its payload, and the payload as `event` if it is an object.
-- DuckDB's parser also takes NaN, infinities and trailing commas, which strict JSON does not.
SELECT *, if(shape = 'object', payload, NULL) AS event
FROM (
    SELECT * EXCLUDE (lenient),
           CASE WHEN lenient IS NULL THEN 'malformed'
                WHEN regexp_matches(regexp_replace(lenient, '"(\\.|[^"\\])*"', '""', 'g'),
                                    '(?i)nan|inf|,\s*[]}]') THEN 'malformed'
                WHEN EXISTS (SELECT 1 FROM json_tree(lenient) GROUP BY parent, key HAVING count(*) > 1) THEN 'malformed'
                WHEN json_type(lenient) = 'OBJECT' THEN 'object'
                ELSE 'not_object' END AS shape
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS lenient FROM topic_messages)
)
