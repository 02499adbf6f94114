-- uses: last_transaction_candidates
SELECT DISTINCT ON (event_id) * EXCLUDE (asked_on, id) FROM last_transaction_candidates
WHERE date IS NULL OR date <= DATE '2025-07-20'
ORDER BY event_id, date DESC NULLS LAST, id
