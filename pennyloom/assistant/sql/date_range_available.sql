SELECT budget_id, min(date) AS min_date, max(date) AS max_date FROM ledger GROUP BY budget_id
