-- uses: validate_responses
WITH polls AS (
    SELECT *, max(fetched_at) FILTER (status = 'ok') OVER (PARTITION BY budget_id) AS last_accepted_at
    FROM (SELECT DISTINCT response_id, fetched_at, full_refresh FROM api_responses)
    JOIN validate_responses USING (response_id)
)
SELECT budget_id, last_accepted_at,
       max(fetched_at) FILTER (status = 'ok' AND lower(full_refresh) IN ('true', '1', 'yes')) AS last_full_refresh_at,
       count(*) AS responses, count(*) FILTER (status <> 'ok') AS rejected,
       count(*) FILTER (status <> 'ok' AND (fetched_at <= last_accepted_at) IS NOT TRUE) AS rejected_since,
       (last_accepted_at >= TIMESTAMPTZ '2025-07-19 14:00:00+00') IS NOT TRUE AS is_stale
FROM polls GROUP BY budget_id, last_accepted_at
