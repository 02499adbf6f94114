-- uses: rows_this_year
SELECT budget_id,
       (row_number() OVER (PARTITION BY budget_id ORDER BY sum(dollars) DESC NULLS FIRST, payee_name))::INT AS row_no,
       payee_name, sum(dollars)::DECIMAL(23, 3) AS total_dollars, count(*) AS transaction_count
FROM rows_this_year WHERE length(payee_name) > 0 GROUP BY budget_id, payee_name
QUALIFY row_no <= 200
