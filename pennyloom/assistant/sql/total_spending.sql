-- uses: rows_this_year
SELECT budget_id, sum(dollars)::DECIMAL(23, 3) AS total_dollars, count(id) AS transaction_count
FROM (SELECT DISTINCT budget_id FROM ledger) LEFT JOIN rows_this_year USING (budget_id)
GROUP BY budget_id
