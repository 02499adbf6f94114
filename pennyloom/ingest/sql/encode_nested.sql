SELECT * REPLACE (to_json(subtransactions)::VARCHAR AS subtransactions) FROM feed_records
