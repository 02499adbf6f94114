-- uses: income_rows
SELECT budget_id, first_day_of_month, year_month, sum(amount)::DECIMAL(28, 2) AS total_income
FROM income_rows GROUP BY ALL
