-- uses: rows_this_year
SELECT budget_id,
       (row_number() OVER (PARTITION BY budget_id ORDER BY sum(dollars) NULLS LAST, category_name NULLS LAST))::INT
           AS row_no,
       category_name, sum(dollars)::DECIMAL(23, 3) AS total_dollars, count(*) AS transaction_count
FROM rows_this_year GROUP BY budget_id, category_name
