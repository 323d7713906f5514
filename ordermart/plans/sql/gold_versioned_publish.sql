-- Readers see the newer build only between its publication and the rollback.
SELECT unnest(['first', 'interrupted', 'rolled_back']) AS moment, * FROM gold_totals
UNION ALL
SELECT 'second', * FROM combined_gold_totals
