-- uses: live_rows
WITH week AS (
    SELECT * FROM live_rows WHERE date BETWEEN DATE '2025-07-07' AND DATE '2025-07-13'
), sections AS (
    SELECT budget_id, 'total' AS section, 1 AS row_no, NULL AS name, sum(dollars) AS total, count(id) AS n
    FROM (SELECT DISTINCT budget_id FROM ledger) LEFT JOIN week USING (budget_id) GROUP BY budget_id
    UNION ALL
    SELECT budget_id, 'category',
           row_number() OVER (PARTITION BY budget_id ORDER BY sum(dollars) NULLS LAST, category_name NULLS LAST),
           category_name, sum(dollars), count(*)
    FROM week GROUP BY budget_id, category_name
    UNION ALL
    SELECT budget_id, 'payee',
           row_number() OVER (PARTITION BY budget_id ORDER BY sum(dollars) DESC NULLS FIRST, payee_name) AS place,
           payee_name, sum(dollars), count(*)
    FROM week WHERE length(payee_name) > 0 GROUP BY budget_id, payee_name QUALIFY place <= 200
)
SELECT budget_id, DATE '2025-07-07' AS week_start, section, row_no::INT AS row_no, name,
       total::DECIMAL(23, 3) AS total_dollars, n AS transaction_count
FROM sections
