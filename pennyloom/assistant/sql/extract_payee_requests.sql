-- uses: payee_texts
SELECT DISTINCT message_id, budget_id, conversation_key, payee_text
FROM chat_messages JOIN payee_texts ON text = content WHERE role = 'user'
