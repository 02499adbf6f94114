-- uses: recent_history
SELECT budget_id, conversation_key,
       last(message_id ORDER BY turn_no) FILTER (role = 'user') AS message_id,
       coalesce(last(content ORDER BY turn_no) FILTER (role = 'user'), '') AS content
FROM recent_history GROUP BY budget_id, conversation_key
