-- uses: live_rows
WITH uses AS (
    SELECT budget_id, 'account' AS kind, account_id AS named_id, account_name AS name, date FROM live_rows
    UNION ALL SELECT budget_id, 'payee', payee_id, payee_name, date FROM live_rows
    UNION ALL SELECT budget_id, 'category', category_id, category_name, date FROM live_rows
), spans AS (
    SELECT budget_id, kind, named_id, name, count(*) AS name_rows, min(date) AS first_date, max(date) AS last_date
    FROM uses WHERE named_id <> '' AND name <> '' GROUP BY ALL
)
SELECT *, count(*) OVER thing AS names,
       first_value(name) OVER (thing ORDER BY last_date DESC NULLS LAST, name_rows DESC, name DESC) AS latest_name
FROM spans WINDOW thing AS (PARTITION BY budget_id, kind, named_id)
QUALIFY names > 1
