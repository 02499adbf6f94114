-- uses: spend_rows
SELECT budget_id, id, lag(id) OVER alike AS earlier_id, date, (date - lag(date) OVER alike)::INT AS days_apart,
       account_name, payee_name, amount_spent
FROM spend_rows WHERE date IS NOT NULL AND account_name IS NOT NULL AND amount_spent > 0
WINDOW alike AS (PARTITION BY budget_id, account_name, payee_name, amount_spent ORDER BY date, id)
QUALIFY days_apart <= 3
