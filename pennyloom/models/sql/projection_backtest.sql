-- uses: transaction_frequency
WITH days AS (
    SELECT *, lead(date) OVER (PARTITION BY budget_id, category_name ORDER BY date) - date AS actual
    FROM (SELECT DISTINCT budget_id, category_name, date FROM transaction_frequency)
), trials AS (
    SELECT d.budget_id, d.category_name, d.date, d.actual, avg(f.days_between) AS predicted
    FROM days d JOIN transaction_frequency f
      ON f.budget_id = d.budget_id AND f.category_name = d.category_name
     AND f.date BETWEEN d.date - INTERVAL 4 YEAR AND d.date
    GROUP BY ALL
)
SELECT budget_id, category_name, count(*) AS trials, avg(predicted) AS mean_predicted_gap,
       avg(actual) AS mean_actual_gap, avg(abs(predicted - actual)) AS mean_absolute_error,
       count(*) FILTER (abs(predicted - actual) <= 7) AS within_week
FROM trials WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL
