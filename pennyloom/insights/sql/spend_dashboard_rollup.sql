-- uses: spend_rows
SELECT budget_id,
       CASE grouping(year, year_month, category_name)
            WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 6 THEN 'category' ELSE 'all'
       END AS level,
       year, year_month, category_name, sum(amount_spent)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count, count(DISTINCT payee_name) AS payee_count
FROM (SELECT *, year(date)::INT AS year FROM spend_rows WHERE date IS NOT NULL)
GROUP BY budget_id, GROUPING SETS (ROLLUP (year, year_month, category_name), (category_name))
