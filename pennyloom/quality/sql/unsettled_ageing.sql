-- uses: live_rows, stage_transactions
SELECT budget_id, account_id,
       CASE WHEN date > DATE '2025-07-20' THEN 'future'
            WHEN date >= DATE '2025-07-13' THEN 'pending'
            WHEN date >= DATE '2025-06-20' THEN 'overdue'
            WHEN date IS NOT NULL THEN 'stale'
            ELSE 'undated' END AS age,
       count(*) AS transaction_count, coalesce(sum(dollars), 0)::DECIMAL(23, 3) AS total_dollars,
       min(date) AS oldest_date
FROM live_rows ANTI JOIN stage_transactions USING (id) GROUP BY ALL
