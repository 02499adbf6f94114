WITH parsed AS (
    SELECT call_id, budget_id, tool_name, if(json_valid(arguments), arguments, NULL)::JSON AS given,
           tool_name <> 'date_range_available' AS dated,
           tool_name IN ('spending_by_payee', 'recent_transactions') AS limited
    FROM tool_calls
), picked AS (
    SELECT *,
           if(dated, given ->> 'start_date', NULL) AS start_text,
           if(dated, given ->> 'end_date', NULL) AS end_text,
           CASE tool_name WHEN 'spending_by_category' THEN json_extract(given, '$.category_filter')
                          WHEN 'recent_transactions' THEN json_extract(given, '$.category') END AS category,
           if(limited, json_extract(given, '$.payee_filter'), NULL) AS payee,
           if(limited, json_type(given, '$.limit'), 'NULL') AS limit_type,
           TRY_CAST(given ->> 'limit' AS BIGINT) AS limit_value
    FROM parsed
), judged AS (
    SELECT *,
           CASE WHEN dated AND NOT limited AND tool_name NOT IN ('spending_by_category', 'total_spending')
                THEN 'unknown_tool'
                WHEN json_type(given) = 'OBJECT'
                 AND (NOT dated OR length(start_text || end_text) = 20
                                   AND TRY_CAST(start_text AS DATE)::VARCHAR = start_text
                                   AND TRY_CAST(end_text AS DATE)::VARCHAR = end_text)
                 AND coalesce(json_type(category), 'NULL') IN ('NULL', 'VARCHAR')
                 AND coalesce(json_type(payee), 'NULL') IN ('NULL', 'VARCHAR')
                 AND (coalesce(limit_type, 'NULL') = 'NULL' OR limit_type IN ('BIGINT', 'UBIGINT') AND limit_value >= 0)
                THEN 'ok' ELSE 'bad_arguments' END AS status
    FROM picked
), accepted AS (
    SELECT call_id, TRY_CAST(start_text AS DATE) AS start_date, TRY_CAST(end_text AS DATE) AS end_date,
           nullif(category ->> '$', '') AS category_filter, nullif(payee ->> '$', '') AS payee_filter,
           CASE WHEN limit_type IS NULL THEN if(tool_name = 'spending_by_payee', 200, 20)
                WHEN limited THEN limit_value END AS row_limit
    FROM judged WHERE status = 'ok'
)
SELECT * FROM (SELECT call_id, budget_id, tool_name, status FROM judged) LEFT JOIN accepted USING (call_id)
