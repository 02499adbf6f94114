-- uses: validate_tool_calls, live_rows
WITH calls AS (
    SELECT * FROM validate_tool_calls WHERE status = 'ok'
), hits AS (
    SELECT c.call_id, c.tool_name, r.*
    FROM calls c JOIN live_rows r ON r.budget_id = c.budget_id AND r.date BETWEEN c.start_date AND c.end_date
    WHERE (category_filter IS NULL OR lower(category_name) LIKE lower('%' || category_filter || '%') ESCAPE '\')
      AND (payee_filter IS NULL OR lower(payee_name) LIKE lower('%' || payee_filter || '%') ESCAPE '\')
), answers AS (
    SELECT call_id, category_name, sum(dollars) AS dollars, count(*) AS transaction_count,
           row_number() OVER (PARTITION BY call_id ORDER BY sum(hits.dollars) NULLS LAST, category_name NULLS LAST)
               AS row_no
    FROM hits WHERE tool_name = 'spending_by_category' GROUP BY call_id, category_name
    UNION ALL BY NAME
    SELECT call_id, payee_name, sum(dollars) AS dollars, count(*) AS transaction_count,
           row_number() OVER (PARTITION BY call_id ORDER BY sum(hits.dollars) DESC NULLS FIRST, payee_name) AS row_no
    FROM hits WHERE tool_name = 'spending_by_payee' AND length(payee_name) > 0 GROUP BY call_id, payee_name
    UNION ALL BY NAME
    SELECT call_id, sum(dollars) AS dollars, count(id) AS transaction_count, 1 AS row_no
    FROM calls LEFT JOIN hits USING (call_id, tool_name) WHERE tool_name = 'total_spending' GROUP BY call_id
    UNION ALL BY NAME
    SELECT call_id, date, payee_name, category_name, memo, dollars,
           row_number() OVER (PARTITION BY call_id ORDER BY date DESC, id) AS row_no
    FROM hits WHERE tool_name = 'recent_transactions'
    UNION ALL BY NAME
    SELECT call_id, min(date) AS min_date, max(date) AS max_date, 1 AS row_no
    FROM calls LEFT JOIN ledger USING (budget_id) WHERE tool_name = 'date_range_available' GROUP BY call_id
)
SELECT c.call_id, coalesce(row_no, 0)::INT AS row_no, status, date, payee_name, category_name, memo,
       dollars::DECIMAL(23, 3) AS dollars, transaction_count, min_date, max_date
FROM validate_tool_calls c
LEFT JOIN answers a ON a.call_id = c.call_id AND a.row_no <= coalesce(c.row_limit, 9223372036854775807)
