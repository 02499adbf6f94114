-- uses: spend_rows
WITH days AS (
    SELECT budget_id, payee_name, date, sum(amount_spent)::DECIMAL(28, 2) AS paid,
           date - lag(date) OVER (PARTITION BY budget_id, payee_name ORDER BY date) AS gap
    FROM spend_rows WHERE date <= DATE '2025-07-20' AND amount_spent > 0 GROUP BY budget_id, payee_name, date
)
SELECT budget_id, payee_name, count(*) AS charge_days, median(gap) AS median_gap,
       min(date) AS first_date, max(date) AS last_date,
       first(paid ORDER BY date) AS first_amount, last(paid ORDER BY date) AS last_amount,
       max(date) >= DATE '2025-07-20' - 45 AS active
FROM days GROUP BY budget_id, payee_name
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 27 AND 34) >= 3 * count(gap)
