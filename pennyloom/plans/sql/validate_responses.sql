-- uses: response_elements
SELECT response_id, budget_id,
       CASE WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN record_count IS NULL THEN 'bad_body'
            WHEN bool_or(bad) THEN 'bad_record'
            ELSE 'ok' END AS status,
       record_count,
       if(record_count IS NULL, NULL, count(*) FILTER (bad)) AS bad_records
FROM response_elements
GROUP BY response_id, budget_id, http_status, record_count
