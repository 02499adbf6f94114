-- uses: spend_rows
SELECT payee_name, count(*) AS estimated_count, (SELECT count(*) FROM spend_rows) AS total_rows
FROM spend_rows GROUP BY payee_name HAVING count(*) >= 0.005 * (SELECT count(*) FROM spend_rows)
