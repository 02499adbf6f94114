-- uses: ingest_incremental, ingest_full_refresh
WITH paired AS (
    SELECT f.id, f.budget_id, i.id IS NULL AS missing, i.date AS incremental_date, f.date AS full_date,
           i.amount AS incremental_amount, f.amount AS full_amount, to_json(f) AS full_row, to_json(i) AS other_row
    FROM ingest_full_refresh f LEFT JOIN ingest_incremental i ON i.id = f.id
), compared AS (
    SELECT *, list_sort([
               field FOR field IN json_keys(full_row)
               IF field NOT IN ('subtransactions', 'load_timestamp', 'budget_id')
                  AND (full_row ->> field) IS DISTINCT FROM (other_row ->> field)
           ]) AS fields
    FROM paired
)
SELECT id, budget_id, if(missing, 'missing', 'stale') AS kind,
       if(missing, NULL, array_to_string(fields, ',')) AS changed_fields,
       incremental_date, full_date, incremental_amount, full_amount
FROM compared WHERE missing OR len(fields) > 0
