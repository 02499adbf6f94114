-- uses: read_payloads
SELECT DISTINCT ON (id) * EXCLUDE (response_id, record_no, fetched_at) FROM read_payloads
ORDER BY id, fetched_at DESC, response_id DESC, record_no DESC
