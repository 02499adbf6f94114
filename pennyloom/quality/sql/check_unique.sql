SELECT batch_id, id, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
FROM feed_records GROUP BY batch_id, id HAVING count(id) > 1
