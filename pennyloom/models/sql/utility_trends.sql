-- uses: enrich_transactions, category_labels
WITH bills AS (
    SELECT *, row_number() OVER (PARTITION BY budget_id, payee_name ORDER BY date NULLS LAST, id) AS bill_no
    FROM enrich_transactions
    WHERE category_name IN (SELECT category_name FROM category_labels WHERE rule_kind = 'utility')
)
SELECT b.budget_id, b.id, b.date, b.year, b.first_day_of_month, b.amount_spent, b.payee_name, b.category_name,
       b.account_name,
       m.amount_spent AS previous_month_amount,
       (b.amount_spent - m.amount_spent)::DOUBLE / nullif(m.amount_spent::DOUBLE, 0) AS mom_change,
       y.amount_spent AS previous_year_amount,
       (b.amount_spent - y.amount_spent)::DOUBLE / nullif(y.amount_spent::DOUBLE, 0) AS yoy_change
FROM bills b
LEFT JOIN bills m
  ON m.budget_id = b.budget_id AND m.payee_name IS NOT DISTINCT FROM b.payee_name AND m.bill_no = b.bill_no - 1
LEFT JOIN bills y
  ON y.budget_id = b.budget_id AND y.payee_name IS NOT DISTINCT FROM b.payee_name AND y.bill_no = b.bill_no - 12
