-- uses: rule_patterns
WITH RECURSIVE trails AS (
    SELECT translate(payee_name, '‘’', '''''') AS name, []::VARCHAR[] AS earlier, count(*) AS row_count
    FROM ledger WHERE payee_name IS NOT NULL GROUP BY name
    UNION ALL
    SELECT coalesce((SELECT arg_min(corrected_name, turn) FROM rule_patterns
                     WHERE lower(translate(name, '‘’', '''''')) LIKE pattern ESCAPE '\'),
                    translate(name, '‘’', '''''')),
           list_append(earlier, name), row_count
    FROM trails WHERE NOT list_contains(earlier, name)
)
SELECT earlier[1] AS payee_name, if(name = earlier[-1], 'settled', 'cycle') AS status,
       list_min(earlier[list_position(earlier, name):]) AS final_name,
       if(name = earlier[-1], len(earlier) - 1, NULL)::INT AS passes, row_count
FROM trails WHERE list_contains(earlier, name)
