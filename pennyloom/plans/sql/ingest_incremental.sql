-- uses: read_payloads
WITH winners AS (
    SELECT DISTINCT ON (id) * FROM read_payloads WHERE date >= DATE '2025-07-06'
    ORDER BY id, fetched_at DESC, response_id DESC, record_no DESC
)
SELECT * FROM ledger ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id, record_no, fetched_at), TIMESTAMPTZ '2025-07-20 14:00:00+00' AS load_timestamp
FROM winners
