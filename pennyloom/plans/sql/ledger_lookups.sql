WITH half_year AS (
    SELECT id, budget_id, date, amount, payee_name, category_name
    FROM ledger WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
)
SELECT 'by_date' AS lookup, * FROM half_year WHERE month(date) = 6
UNION ALL
SELECT 'by_category', * FROM half_year WHERE category_name = 'Groceries'
UNION ALL
SELECT 'by_payee', * FROM half_year WHERE payee_name = 'Parcelorn Online'
