WITH kinds AS (
    SELECT DISTINCT *,
           CASE WHEN type = 'slash_command' THEN 'command'
                WHEN length(bot_id) > 0 THEN NULL
                WHEN type = 'app_mention' THEN 'mention'
                WHEN type = 'message' AND channel_type = 'im' THEN 'direct' END AS kind,
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS padding
    FROM chat_events
), cleaned AS (
    SELECT event_id, budget_id, event_time, kind,
           CASE kind WHEN 'direct' THEN channel
                     WHEN 'mention' THEN channel || coalesce(':' || nullif(thread_ts, ''), ':' || nullif(ts, ''), '')
                     ELSE 'slash:' || nullif(regexp_replace(user_id, padding, '', 'g'), '') END AS conversation_key,
           regexp_replace(if(kind = 'mention', regexp_replace(text, '<@[A-Z0-9]+>', '', 'g'), text), padding, '', 'g')
               AS text
    FROM kinds WHERE kind IS NOT NULL
)
SELECT * FROM cleaned WHERE text <> ''
