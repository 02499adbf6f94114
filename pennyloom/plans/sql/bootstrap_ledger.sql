-- uses: feed_winners
SELECT * EXCLUDE (record_id, batch_id, budget_id, fetched_at),
       TIMESTAMPTZ '2025-07-20 14:00:00+00' AS load_timestamp, budget_id
FROM feed_winners
