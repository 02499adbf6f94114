-- uses: enrich_transactions
SELECT budget_id, id, date, first_day_of_month, year_month, payee_name, import_payee_name, amount, amount_spent,
       cleared, memo, category_name, account_name, transaction_type, load_timestamp_ct
FROM enrich_transactions
WHERE transaction_type IN ('interest', 'non-transfer')
  AND contains(lower(category_name), 'ready to assign')
  AND payee_name <> 'Starting Balance'
