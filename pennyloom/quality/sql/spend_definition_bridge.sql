-- uses: enrich_transactions, income_rows, spend_rows
WITH classed AS (
    SELECT l.budget_id, strftime(l.date, '%Y-%m') AS year_month, coalesce(l.amount, 0) * -0.001 AS value,
           s.amount_spent,
           CASE WHEN e.id IS NULL THEN 'unsettled' WHEN e.transaction_type = 'transfer' THEN 'transfers'
                WHEN i.id IS NOT NULL THEN 'income' WHEN s.id IS NOT NULL THEN 'spend' ELSE 'other' END AS class
    FROM ledger l
    LEFT JOIN enrich_transactions e ON e.id = l.id
    LEFT JOIN income_rows i ON i.id = l.id
    LEFT JOIN spend_rows s ON s.id = l.id
    WHERE l.deleted IS NOT TRUE AND l.date IS NOT NULL
)
SELECT budget_id, year_month, sum(value)::DECIMAL(23, 3) AS raw_total,
       sum(if(class = 'unsettled', value, 0))::DECIMAL(23, 3) AS unsettled,
       sum(if(class = 'transfers', value, 0))::DECIMAL(23, 3) AS transfers,
       sum(if(class = 'income', value, 0))::DECIMAL(23, 3) AS income,
       sum(if(class = 'other', value, 0))::DECIMAL(23, 3) AS other_excluded,
       sum(coalesce(value - amount_spent, 0))::DECIMAL(23, 3) AS rounding,
       sum(coalesce(amount_spent, 0))::DECIMAL(23, 3) AS model_spend
FROM classed GROUP BY ALL
