-- uses: spend_rows
WITH payees AS (
    SELECT budget_id, first_day_of_week, payee_name, sum(amount_spent)::DECIMAL(28, 2) AS spend
    FROM spend_rows GROUP BY ALL
), weeks AS (
    SELECT budget_id, first_day_of_week, sum(spend)::DECIMAL(28, 2) AS total_spend,
           first({'name': payee_name, 'spend': spend} ORDER BY spend DESC NULLS FIRST, payee_name) AS best
    FROM payees GROUP BY ALL
), paired AS (
    SELECT *, lag(total_spend) OVER (PARTITION BY budget_id ORDER BY first_day_of_week NULLS LAST) AS earlier
    FROM weeks
)
SELECT budget_id, first_day_of_week, total_spend, earlier AS previous_week_spend,
       if(total_spend = 0, 0, (total_spend - earlier)::DOUBLE / nullif(total_spend::DOUBLE, 0)) AS pct_change,
       best.name AS top_payee_name, best.spend AS top_payee_spend
FROM paired
