WITH settled AS (
    SELECT budget_id, account_id, date_trunc('month', date)::DATE AS first_day_of_month,
           round(coalesce(amount, 0) * 0.001, 2) AS dollars
    FROM ledger
    WHERE deleted IS NOT TRUE AND cleared IN ('cleared', 'reconciled') AND account_id IS NOT NULL
      AND date <= DATE '2025-07-20'
), calendar AS (
    SELECT budget_id, account_id,
           unnest(generate_series(min(settled.first_day_of_month), DATE '2025-07-01', INTERVAL 1 MONTH))::DATE
               AS first_day_of_month
    FROM settled GROUP BY budget_id, account_id
), flows AS (
    SELECT budget_id, account_id, first_day_of_month,
           sum(if(dollars > 0, dollars, 0))::DECIMAL(28, 2) AS inflow,
           sum(if(dollars < 0, -dollars, 0))::DECIMAL(28, 2) AS outflow
    FROM calendar LEFT JOIN settled USING (budget_id, account_id, first_day_of_month) GROUP BY ALL
)
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY budget_id, account_id ORDER BY first_day_of_month))::DECIMAL(28, 2)
              AS closing_balance
FROM flows
