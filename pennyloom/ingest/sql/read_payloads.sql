-- uses: response_elements, validate_responses
SELECT response_id, record_no, budget_id, fetched_at,
       unnest(json_transform(element, '{
           "id": "VARCHAR", "date": "DATE", "amount": "BIGINT", "approved": "BOOLEAN", "cleared": "VARCHAR",
           "debt_transaction_type": "VARCHAR", "deleted": "BOOLEAN", "flag_color": "VARCHAR",
           "flag_name": "VARCHAR", "import_id": "VARCHAR", "import_payee_name": "VARCHAR",
           "import_payee_name_original": "VARCHAR", "matched_transaction_id": "VARCHAR", "memo": "VARCHAR",
           "payee_id": "VARCHAR", "payee_name": "VARCHAR", "category_id": "VARCHAR", "category_name": "VARCHAR",
           "account_id": "VARCHAR", "account_name": "VARCHAR", "subtransactions": "VARCHAR",
           "transfer_account_id": "VARCHAR", "transfer_transaction_id": "VARCHAR"}'))
FROM response_elements
WHERE record_no IS NOT NULL AND response_id IN (SELECT response_id FROM validate_responses WHERE status = 'ok')
