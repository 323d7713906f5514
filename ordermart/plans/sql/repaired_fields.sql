-- The fields of each message after the four harmless repairs.
SELECT * REPLACE (
    if(is_quoted_number, 'number', json_type) AS json_type,
    if(is_quoted_number, try_cast(text AS DOUBLE), number) AS number,
    coalesce(listed[list_position([lower(value) FOR value IN listed], folded)], text) AS text)
FROM (
    SELECT *,
           declared_type = 'number' AND regexp_full_match(text, '-?\d+(\.\d+)?') AS is_quoted_number,
           if(regexp_full_match(text, '[ -~]*'), lower(trim(text, ' ')), NULL) AS folded
    FROM message_fields
)
WHERE declared_type IS NOT NULL AND NOT (json_type = 'null' AND regexp_matches(field_name, '_(name|city)$'))
