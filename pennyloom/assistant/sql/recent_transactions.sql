-- uses: rows_this_year
SELECT budget_id, (row_number() OVER (PARTITION BY budget_id ORDER BY date DESC, id))::INT AS row_no,
       date, payee_name, category_name, dollars AS amount_dollars, memo
FROM rows_this_year QUALIFY row_no <= 20
