-- uses: enrich_transactions, income_rows, spend_rows, monthly_income, monthly_spend, monthly_savings
WITH key_values AS (
    SELECT budget_id, 'enrich_transactions' AS model, id AS value FROM enrich_transactions
    UNION ALL SELECT budget_id, 'income_rows', id FROM income_rows
    UNION ALL SELECT budget_id, 'spend_rows', id FROM spend_rows
    UNION ALL SELECT budget_id, 'monthly_income', year_month FROM monthly_income
    UNION ALL SELECT budget_id, 'monthly_spend', year_month FROM monthly_spend
    UNION ALL SELECT budget_id, 'monthly_savings', year_month FROM monthly_savings
), findings AS (
    SELECT budget_id, model, 'not_null' AS check_name, 1 AS found FROM key_values WHERE value IS NULL
    UNION ALL
    SELECT budget_id, model, 'unique', 1 FROM key_values GROUP BY budget_id, model, value HAVING count(value) > 1
), models AS (
    SELECT budget_id, unnest(['enrich_transactions', 'income_rows', 'spend_rows',
                              'monthly_income', 'monthly_spend', 'monthly_savings']) AS model
    FROM (SELECT DISTINCT budget_id FROM ledger)
)
SELECT budget_id, model, if(model LIKE 'monthly%', 'year_month', 'id') AS column_name, check_name,
       count(found) AS failures, count(found) = 0 AS passed
FROM (SELECT *, unnest(['unique', 'not_null']) AS check_name FROM models)
LEFT JOIN findings USING (budget_id, model, check_name)
GROUP BY ALL
