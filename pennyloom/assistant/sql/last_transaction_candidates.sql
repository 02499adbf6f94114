-- uses: key_messages, payee_texts, live_rows
-- For each question, every transaction that matches it and one row without any, each with its reply.
WITH questions AS (
    SELECT event_id, budget_id, timezone('UTC', event_time)::DATE AS asked_on, conversation_key, payee_text
    FROM key_messages JOIN payee_texts USING (text)
)
SELECT q.*, r.date, r.payee_name, r.dollars AS amount_dollars,
       format('Your last transaction at {} was on {} for {}.', r.payee_name, r.date::VARCHAR,
              coalesce('$' || round(r.dollars, 2)::VARCHAR, 'None')) AS reply,
       r.id
FROM questions q JOIN live_rows r USING (budget_id)
WHERE r.date >= DATE '1900-01-01' AND lower(r.payee_name) LIKE lower('%' || q.payee_text || '%') ESCAPE '\'
UNION ALL BY NAME
SELECT *, format('I couldn''t find any transactions matching ''{}''.', payee_text) AS reply FROM questions
