-- uses: spend_rows
WITH calendar AS (
    SELECT budget_id, unnest(generate_series(min(spend_rows.date), DATE '2025-07-20', INTERVAL 1 DAY))::DATE AS date
    FROM spend_rows GROUP BY budget_id
), days AS (
    SELECT budget_id, date, coalesce(sum(amount_spent), 0)::DECIMAL(28, 2) AS day_spend
    FROM calendar LEFT JOIN spend_rows USING (budget_id, date) GROUP BY ALL
)
SELECT *,
       (sum(day_spend) OVER (PARTITION BY budget_id ORDER BY date ROWS 29 PRECEDING))::DECIMAL(28, 2)
           AS trailing_30_days,
       (sum(day_spend) OVER (PARTITION BY budget_id, date_trunc('month', date) ORDER BY date))::DECIMAL(28, 2)
           AS month_to_date
FROM days
