-- Bronze with each order's rows numbered from the latest version, and the reason a row is BAD.
SELECT *,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY event_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, buyer_id DESC NULLS LAST,
                    seller_id DESC NULLS LAST, seller_name DESC NULLS LAST, seller_city DESC NULLS LAST,
                    product_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                    quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_amount DESC NULLS LAST,
                    status DESC NULLS LAST, buyer_city DESC NULLS LAST) AS recency,
       CASE WHEN seller_id IS NULL THEN 'no_seller'
            WHEN total_amount <= 0 THEN 'bad_amount'
            WHEN event_ts IS NOT NULL AND event_time IS NULL THEN 'bad_time' END AS defect
FROM timed_bronze
