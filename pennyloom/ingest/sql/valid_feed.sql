-- The distinct feed records that can be loaded, with the ledger's types.
SELECT DISTINCT * REPLACE (TRY_CAST(date AS DATE) AS date, to_json(subtransactions)::VARCHAR AS subtransactions)
FROM feed_records f
WHERE id IS NOT NULL AND length(f.date) = 10 AND TRY_CAST(f.date AS DATE)::VARCHAR = f.date
