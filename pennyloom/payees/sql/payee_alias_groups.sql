WITH RECURSIVE named AS (
    SELECT * FROM ledger WHERE deleted IS NOT TRUE AND length(payee_name) > 0
), names AS (
    SELECT budget_id, payee_name, count(*) AS name_rows FROM named GROUP BY ALL
), ties AS (
    SELECT budget_id, payee_name, 'id ' || nullif(payee_id, '') AS tie FROM named
    UNION
    SELECT budget_id, payee_name, 'bank ' || nullif(import_payee_name, '') FROM named
), reach AS (
    SELECT budget_id, payee_name, name_rows, payee_name AS other FROM names
    UNION
    SELECT r.budget_id, r.payee_name, r.name_rows, b.payee_name
    FROM reach r
    JOIN ties a ON a.budget_id = r.budget_id AND a.payee_name = r.other
    JOIN ties b ON b.budget_id = a.budget_id AND b.tie = a.tie
)
SELECT r.budget_id, r.payee_name, first(n.payee_name ORDER BY n.name_rows DESC, n.payee_name) AS canonical_name,
       r.name_rows, count(*) AS group_names, sum(n.name_rows)::BIGINT AS group_rows
FROM reach r JOIN names n ON n.budget_id = r.budget_id AND n.payee_name = r.other
GROUP BY r.budget_id, r.payee_name, r.name_rows
