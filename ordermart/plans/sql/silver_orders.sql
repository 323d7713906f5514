-- The latest version of each order, with defaults, typed times and the quality flag.
SELECT order_id, buyer_id, seller_id,
       coalesce(seller_name, 'Unknown') AS seller_name,
       coalesce(seller_city, 'Unknown') AS seller_city,
       product_id,
       coalesce(product_name, 'Unknown') AS product_name,
       coalesce(category, 'Uncategorized') AS category,
       coalesce(quantity, 1) AS quantity,
       coalesce(unit_price, 0) AS unit_price,
       coalesce(total_amount, 0) AS total_amount,
       coalesce(status, 'UNKNOWN') AS status,
       coalesce(buyer_city, 'Unknown') AS buyer_city,
       event_time AS event_ts,
       ingest_time AS ingested_at,
       event_time::DATE AS order_date,
       hour(event_time)::INT AS order_hour,
       status IS NOT DISTINCT FROM 'CANCELLED' AS is_cancelled,
       if(defect IS NULL, 'GOOD', 'BAD') AS dq_flag
FROM ranked_versions
WHERE recency = 1 AND order_id IS NOT NULL
