-- uses: correct_ledger_payees
SELECT * FROM correct_ledger_payees WHERE deleted IS NOT TRUE AND cleared IN ('cleared', 'reconciled')
