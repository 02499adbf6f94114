-- One row per element of data.transactions, or one with a null record_no for a response without any.
WITH parsed AS (
    SELECT *, if(json_valid(body) AND http_status NOT BETWEEN 400 AND 599, body, NULL)::JSON AS document
    FROM (SELECT DISTINCT * FROM api_responses)
), listed AS (
    SELECT * EXCLUDE (body, document),
           if(json_type(document, '$.data.transactions') = 'ARRAY',
              json_extract(document, '$.data.transactions[*]'), NULL) AS elements
    FROM parsed
), flat AS (
    SELECT * EXCLUDE (elements), len(elements) AS record_count,
           unnest(if(len(elements) > 0, elements, [NULL])) AS element,
           generate_subscripts(elements, 1)::INT AS record_no
    FROM listed
)
SELECT *, record_no IS NOT NULL AND (
           json_type(element) = 'OBJECT'
           AND json_type(element, '$.id') <> 'NULL'
           AND TRY_CAST(element ->> 'date' AS DATE)::VARCHAR = (element ->> 'date')
           AND length(element ->> 'date') = 10
           AND (coalesce(json_type(element, '$.amount'), 'NULL') = 'NULL'
                OR json_type(element, '$.amount') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(element ->> 'amount' AS BIGINT) IS NOT NULL)
           AND coalesce(json_type(element, '$.approved'), 'NULL') IN ('NULL', 'BOOLEAN')
           AND coalesce(json_type(element, '$.deleted'), 'NULL') IN ('NULL', 'BOOLEAN')
       ) IS NOT TRUE AS bad
FROM flat
