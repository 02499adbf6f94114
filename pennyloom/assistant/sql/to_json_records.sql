-- uses: recent_transactions
SELECT budget_id, count(row_no)::INT AS record_count,
       coalesce(to_json(list({'date': date::VARCHAR, 'payee_name': payee_name, 'category_name': category_name,
                              'amount_dollars': amount_dollars::VARCHAR, 'memo': memo} ORDER BY row_no)
                        FILTER (row_no IS NOT NULL))::VARCHAR, '[]') AS result
FROM (SELECT DISTINCT budget_id FROM ledger) LEFT JOIN recent_transactions USING (budget_id)
GROUP BY budget_id
