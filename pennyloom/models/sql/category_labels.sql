-- Each category name of the ledger with the kinds of rule that it matches.
SELECT DISTINCT category_name, rule_kind
FROM (SELECT DISTINCT category_name FROM ledger)
JOIN category_rules
  ON lower(category_name)
     LIKE (lower(pattern) || repeat('\', (length(pattern) - length(rtrim(pattern, '\'))) % 2)) ESCAPE '\'
