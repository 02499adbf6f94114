-- uses: monthly_income, monthly_spend
SELECT budget_id, first_day_of_month, year_month, total_income, total_spend,
       (total_income - total_spend)::DECIMAL(28, 2) AS total_savings,
       total_savings::DOUBLE / nullif(total_income::DOUBLE, 0) AS savings_rate,
       if(total_savings > 0, 'saved', NULL) AS savings_status
FROM monthly_income LEFT JOIN monthly_spend USING (budget_id, first_day_of_month, year_month)
