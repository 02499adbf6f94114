-- uses: last_transaction_candidates
SELECT DISTINCT ON (event_id) * EXCLUDE (id) FROM last_transaction_candidates
WHERE date IS NULL OR date <= asked_on
ORDER BY event_id, date DESC NULLS LAST, id
