-- The periods during which a seller's details stayed the same.
SELECT seller_id, (row_number() OVER in_time)::INT AS version, seller_name, city, category,
       registered_at AS valid_from, lead(registered_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM (
        SELECT * FROM seller_versions
        WHERE seller_id IS NOT NULL AND registered_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY seller_id, registered_at ORDER BY load_id DESC) = 1
    )
    QUALIFY [seller_name, city, category]
        IS DISTINCT FROM lag([seller_name, city, category]) OVER (PARTITION BY seller_id ORDER BY registered_at)
)
WINDOW in_time AS (PARTITION BY seller_id ORDER BY registered_at)
