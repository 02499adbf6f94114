-- uses: validate_responses, read_payloads
WITH runs AS (
    SELECT DISTINCT response_id, status, budget_id,
           date_trunc('day', fetched_at + INTERVAL 21 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 3 HOUR AS run_at
    FROM api_responses JOIN validate_responses USING (response_id, budget_id)
), records AS (
    SELECT p.*, run_at, date < run_at::DATE - 14 AS is_old FROM read_payloads p JOIN runs USING (response_id)
), winners AS (
    SELECT DISTINCT ON (run_at, id) run_at, id, budget_id, amount FROM records WHERE NOT is_old
    ORDER BY run_at, id, fetched_at DESC, response_id DESC, record_no DESC
), steps AS (
    SELECT run_at, budget_id, lag(id) OVER by_run IS NULL AS is_new,
           coalesce(amount, 0)::HUGEINT - coalesce(lag(amount) OVER by_run, 0) AS change
    FROM (FROM winners UNION ALL BY NAME SELECT id, amount FROM ledger)
    WINDOW by_run AS (PARTITION BY id ORDER BY run_at NULLS FIRST)
    QUALIFY run_at IS NOT NULL
)
SELECT run_at, budget_id, count(status) AS responses, count(*) FILTER (status <> 'ok') AS rejected,
       count(is_old) AS records, count(*) FILTER (is_old) AS too_old,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated,
       TRY_CAST(coalesce(sum(change), 0) AS BIGINT) AS amount_change
FROM (FROM runs UNION ALL BY NAME SELECT run_at, budget_id, is_old FROM records UNION ALL BY NAME FROM steps)
GROUP BY run_at, budget_id
