-- uses: transaction_frequency
WITH history AS (
    SELECT budget_id, category_name, max(date) AS date, avg(days_between) AS mean_gap,
           sum(days_between) * 86400000000 AS micros, nullif(count(days_between), 0) AS gaps
    FROM transaction_frequency WHERE date >= DATE '2021-07-20' GROUP BY budget_id, category_name
)
SELECT f.*, mean_gap AS avg_days_between,
       f.date::TIMESTAMP + to_microseconds(((2 * micros + gaps) // (2 * gaps))::BIGINT) AS next_projected_date,
       1 AS rnk
FROM transaction_frequency f JOIN history USING (budget_id, category_name, date)
