SELECT 'feed_records' AS table_name, 'id' AS column_name, budget_id, record_id, id FROM feed_records WHERE id IS NULL
UNION ALL
SELECT 'feed_records', 'date', budget_id, record_id, id FROM feed_records WHERE date IS NULL
UNION ALL
SELECT 'ledger', 'date', budget_id, NULL, id FROM ledger WHERE date IS NULL
