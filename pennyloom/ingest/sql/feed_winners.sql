-- uses: valid_feed
SELECT DISTINCT ON (id) * FROM valid_feed ORDER BY id, fetched_at DESC, record_id DESC
