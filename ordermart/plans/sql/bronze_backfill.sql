-- Bronze with the date of the folder that each row lies in.
SELECT *,
       coalesce(try_cast(regexp_extract(event_ts, '^\d{4}-\d\d-\d\d') AS DATE),
                try_cast(regexp_extract(ingested_at, '^\d{4}-\d\d-\d\d') AS DATE)) AS date
FROM bronze_orders
