-- uses: spend_rows
WITH centred AS (
    SELECT *, (amount_spent * 100)::BIGINT AS cents,
           median((amount_spent * 100)::BIGINT) OVER (PARTITION BY budget_id, category_name) AS middle
    FROM spend_rows WHERE amount_spent > 0
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER peers AS deviation, count(*) OVER peers AS n
    FROM centred WINDOW peers AS (PARTITION BY budget_id, category_name)
)
SELECT budget_id, id, date, payee_name, category_name, amount_spent, middle / 100 AS median_amount,
       deviation / 100 AS median_deviation, (cents - middle) / deviation AS score
FROM spread WHERE n >= 10 AND deviation > 0 AND cents - middle > 6 * deviation
