-- uses: upsert_ledger
SELECT budget_id, account_id,
       coalesce(sum(if(cleared IN ('cleared', 'reconciled'), amount, 0) * 0.001), 0)::DECIMAL(23, 3) AS settled_balance,
       coalesce(sum(if(cleared IN ('cleared', 'reconciled'), 0, amount) * 0.001), 0)::DECIMAL(23, 3) AS pending_balance,
       count(*) AS transaction_count, max(date) AS last_date
FROM upsert_ledger WHERE deleted IS NOT TRUE GROUP BY budget_id, account_id
