SELECT a.budget_id, a.id, a.transfer_transaction_id,
       CASE WHEN b.id IS NULL THEN 'missing'
            WHEN b.deleted THEN 'partner_deleted'
            WHEN b.transfer_transaction_id IS DISTINCT FROM a.id THEN 'one_way'
            WHEN a.amount + b.amount IS DISTINCT FROM 0 THEN 'amount_mismatch'
            ELSE 'ok' END AS status,
       a.amount + b.amount AS imbalance, (b.date - a.date)::INT AS days_apart
FROM ledger a
LEFT JOIN ledger b ON b.budget_id = a.budget_id AND b.id = a.transfer_transaction_id AND b.id <> a.id
WHERE a.deleted IS NOT TRUE AND a.transfer_transaction_id IS NOT NULL
