-- Payee rules in the order in which they are tried, with a last lone backslash made literal for LIKE.
SELECT rule_id, corrected_name,
       row_number() OVER (ORDER BY priority, rule_id) AS turn,
       lower(pattern) || repeat('\', (length(pattern) - length(rtrim(pattern, '\'))) % 2) AS pattern
FROM payee_rules
