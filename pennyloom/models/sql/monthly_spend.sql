-- uses: spend_rows
SELECT budget_id, first_day_of_month, year_month, sum(amount_spent)::DECIMAL(28, 2) AS total_spend
FROM spend_rows GROUP BY ALL
