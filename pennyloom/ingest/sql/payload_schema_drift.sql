-- uses: response_elements
WITH objects AS (
    SELECT timezone('UTC', fetched_at)::DATE AS fetch_day, element
    FROM response_elements WHERE json_type(element) = 'OBJECT'
), record_fields AS (
    SELECT column_name AS field FROM (DESCRIBE ledger) WHERE column_name NOT IN ('load_timestamp', 'budget_id')
), fields AS (
    SELECT fetch_day, unnest(json_keys(element)) AS field FROM objects
    UNION
    SELECT fetch_day, unnest((SELECT list(field) FROM record_fields)) FROM objects
), kinds AS (
    SELECT fetch_day, field, json_type(element, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM fields JOIN objects USING (fetch_day)
)
SELECT fetch_day, field, field IN (SELECT field FROM record_fields) AS known,
       count(*) FILTER (kind <> 'NULL') AS with_value,
       count(*) FILTER (kind = 'NULL') AS with_null,
       count(*) FILTER (kind IS NULL) AS missing
FROM kinds GROUP BY fetch_day, field
