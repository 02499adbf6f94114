-- uses: read_payloads
WITH winners AS (
    SELECT DISTINCT ON (id) * FROM read_payloads
    WHERE response_id IN (SELECT response_id FROM api_responses WHERE lower(full_refresh) IN ('true', '1', 'yes'))
       OR timezone('UTC', fetched_at)::DATE - date <= 14
    ORDER BY id, fetched_at DESC, response_id DESC, record_no DESC
)
SELECT * FROM ledger ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id, record_no, fetched_at), fetched_at AS load_timestamp FROM winners
