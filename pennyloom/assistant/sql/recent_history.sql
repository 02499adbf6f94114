WITH kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM chat_messages)
    QUALIFY row_number() OVER (PARTITION BY budget_id, conversation_key ORDER BY sent_at DESC, message_id DESC) <= 20
)
SELECT budget_id, conversation_key,
       (row_number() OVER (PARTITION BY budget_id, conversation_key ORDER BY sent_at, message_id))::INT AS turn_no,
       message_id, role, content
FROM kept
