-- The places at which each document names a licence word for word.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), names(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), places AS (
    SELECT doc_id, label, place - step AS first_word
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    JOIN (SELECT label, len(phrase) AS size, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS step FROM names)
        USING (word)
    GROUP BY doc_id, label, first_word, size
    HAVING count(*) = size
)
SELECT doc_id, any_value(n_words) AS n_words, count(label) AS n_base,
       min(first_word) AS first_word, max(first_word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN places USING (doc_id)
GROUP BY doc_id
