-- uses: rule_patterns
WITH unified AS (
    SELECT * REPLACE (translate(payee_name, '‘’', '''''') AS payee_name) FROM ledger
), corrections AS (
    SELECT payee_name, arg_min(corrected_name, turn) AS corrected_name
    FROM (SELECT DISTINCT payee_name FROM unified)
    JOIN rule_patterns ON lower(payee_name) LIKE pattern ESCAPE '\'
    GROUP BY payee_name
)
SELECT u.* REPLACE (coalesce(c.corrected_name, u.payee_name) AS payee_name)
FROM unified u LEFT JOIN corrections c ON c.payee_name = u.payee_name
