-- uses: valid_feed
WITH aged AS (
    SELECT f.budget_id, timezone('UTC', f.fetched_at)::DATE AS fetch_day, fetch_day - v.date AS age
    FROM (SELECT DISTINCT record_id, budget_id, fetched_at FROM feed_records) f
    LEFT JOIN valid_feed v USING (record_id)
)
SELECT budget_id, fetch_day,
       count(*) FILTER (age BETWEEN 0 AND 14) AS on_time, count(*) FILTER (age > 14) AS late,
       count(*) FILTER (age < 0) AS future, count(*) FILTER (age IS NULL) AS invalid,
       (max(age) FILTER (age > 14))::INT AS max_days_late
FROM aged GROUP BY budget_id, fetch_day
