-- uses: key_messages
-- Every chat text that asks for the last transaction at a payee, with that payee.
WITH asking AS (
    SELECT text FROM (SELECT text FROM key_messages UNION SELECT content FROM chat_messages)
    WHERE regexp_matches(lower(text), 'last (transaction|purchase|time)')
      AND regexp_matches(lower(text), 'transaction|purchase')
), phrases AS (
    SELECT text,
           regexp_extract(text, '(?i)(?:^|[^\pL\pN_])(?:at|from)[\pZ\t-\r\x85]+(.+?)(?:[?.!]|\n?$)', 1) AS phrase
    FROM asking
)
SELECT text, regexp_replace(trim(phrase, ' ?!.'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS payee_text
FROM phrases WHERE payee_text <> ''
