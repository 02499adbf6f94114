-- uses: spend_rows
WITH parents AS (
    SELECT s.id, s.budget_id, s.year_month, s.category_name, coalesce(l.amount, 0) AS amount,
           if(json_valid(l.subtransactions), l.subtransactions, NULL)::JSON AS split
    FROM spend_rows s JOIN ledger l ON l.id = s.id WHERE s.date IS NOT NULL
), lines AS (
    SELECT id, budget_id, year_month, coalesce(line ->> 'category_name', category_name) AS category_name,
           TRY_CAST(line ->> 'amount' AS BIGINT) AS amount
    FROM (SELECT *, unnest(json_extract(split, '$[*]')) AS line FROM parents)
    WHERE json_type(line, '$.amount') IN ('BIGINT', 'UBIGINT')
      AND json_extract(line, '$.deleted')::VARCHAR IS DISTINCT FROM 'true'
), pieces AS (
    SELECT *, true AS is_line FROM lines
    UNION ALL
    SELECT id, budget_id, year_month, category_name, amount - coalesce(shared, 0), false
    FROM parents LEFT JOIN (SELECT id, sum(amount) AS shared FROM lines GROUP BY id) USING (id)
    WHERE amount IS DISTINCT FROM shared
)
SELECT budget_id, year_month, category_name, (sum(amount)::DECIMAL(23, 0) * -0.001)::DECIMAL(23, 3) AS total_dollars,
       count(*) AS pieces, count(*) FILTER (is_line) AS split_pieces
FROM pieces GROUP BY ALL
