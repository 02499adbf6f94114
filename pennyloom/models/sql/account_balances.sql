-- uses: live_rows
WITH marked AS (SELECT *, cleared IN ('cleared', 'reconciled') AS settled FROM live_rows)
SELECT budget_id, account_id,
       coalesce(-sum(dollars) FILTER (settled), 0)::DECIMAL(23, 3) AS settled_balance,
       coalesce(-sum(dollars) FILTER (settled IS NOT TRUE), 0)::DECIMAL(23, 3) AS pending_balance,
       count(*) AS transaction_count, max(date) AS last_date
FROM marked GROUP BY budget_id, account_id
