-- uses: feed_winners
SELECT * FROM ledger ANTI JOIN feed_winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, batch_id, fetched_at), TIMESTAMPTZ '2025-07-20 14:00:00+00' AS load_timestamp
FROM feed_winners
