-- uses: valid_feed
WITH observations AS (
    SELECT *, (date, amount, cleared, deleted, payee_name, category_name, account_id, memo) AS state,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST, record_id) AS turn
    FROM (FROM ledger UNION ALL BY NAME FROM valid_feed)
), starts AS (
    SELECT * FROM observations QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, (row_number() OVER in_order)::INT AS version, budget_id,
       coalesce(fetched_at, load_timestamp) AS valid_from, lead(fetched_at) OVER in_order AS valid_to,
       date, amount, cleared, deleted, payee_name, category_name, account_id, memo
FROM starts WINDOW in_order AS (PARTITION BY id ORDER BY turn)
