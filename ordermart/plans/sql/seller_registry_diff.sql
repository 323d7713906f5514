-- The seller dimension against the registry's current rows.
SELECT seller_id,
       CASE WHEN r.seller_id IS NULL THEN 'only_gold' WHEN g.seller_id IS NULL THEN 'only_registry'
            WHEN g.seller_name = r.seller_name AND g.city = r.city THEN 'same' ELSE 'different' END AS state,
       g.seller_name AS gold_name, r.seller_name AS registry_name, g.city AS gold_city, r.city AS registry_city,
       (SELECT count(*) FROM fact_orders f WHERE f.seller_id = g.seller_id) AS fact_count
FROM dim_seller g FULL JOIN upsert_by_version r USING (seller_id)
WHERE seller_id IS NOT NULL
