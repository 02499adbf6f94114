-- uses: spend_rows
SELECT budget_id, category_name,
       coalesce(sum(amount_spent) FILTER (year_month = '2025-07'), 0)::DECIMAL(28, 2) AS month_to_date,
       coalesce(sum(amount_spent) FILTER (year_month < '2025-07' AND day(date) <= 20), 0)::DOUBLE / 3 AS usual_to_date,
       coalesce(sum(amount_spent) FILTER (year_month < '2025-07'), 0)::DOUBLE / 3 AS usual_month,
       month_to_date + usual_month - usual_to_date AS projected_month
FROM spend_rows WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-07-20' GROUP BY budget_id, category_name
