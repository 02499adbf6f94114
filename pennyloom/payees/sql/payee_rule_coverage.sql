-- uses: rule_patterns
WITH hits AS (
    SELECT rule_id, budget_id, name, name <> corrected_name AS changes, turn = min(turn) OVER (PARTITION BY id) AS won
    FROM (SELECT id, budget_id, translate(payee_name, '‘’', '''''') AS name FROM ledger)
    JOIN rule_patterns ON lower(name) LIKE pattern ESCAPE '\'
)
SELECT rule_id, CASE bool_or(won) WHEN true THEN 'active' WHEN false THEN 'shadowed' ELSE 'unused' END AS status,
       count(won) AS matched_rows, count(*) FILTER (won) AS won_rows,
       count(*) FILTER (won AND changes) AS changed_rows,
       count(DISTINCT name) FILTER (won) AS won_names, count(DISTINCT budget_id) FILTER (won) AS won_budgets
FROM payee_rules LEFT JOIN hits USING (rule_id) GROUP BY rule_id
