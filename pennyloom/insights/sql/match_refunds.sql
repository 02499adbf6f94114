-- uses: spend_rows
SELECT DISTINCT ON (r.id) r.budget_id, r.id, r.date, r.payee_name, -r.amount_spent AS refund_amount,
       p.id AS purchase_id, p.date AS purchase_date, (r.date - p.date)::INT AS days_to_refund
FROM spend_rows r
LEFT JOIN spend_rows p
  ON p.budget_id = r.budget_id AND p.payee_name = r.payee_name AND p.amount_spent = -r.amount_spent
 AND p.date BETWEEN r.date - 90 AND r.date
WHERE r.amount_spent < 0 AND r.date IS NOT NULL
ORDER BY r.id, p.date DESC, p.id
