-- Each seller's highest version, then the later insert.
SELECT * FROM seller_versions
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY registered_at DESC NULLS LAST, load_id DESC) = 1
