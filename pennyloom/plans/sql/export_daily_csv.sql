-- uses: payload_winners
WITH texts AS (
    SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM payload_winners
    WHERE date BETWEEN DATE '2025-07-06' AND DATE '2025-07-20'
)
SELECT strftime(date::DATE, 'year=%Y/month=%m/day=%d') AS folder,
       * REPLACE (budget_id::BIGINT AS budget_id, date::DATE AS date, amount::BIGINT AS amount,
                  approved::BOOLEAN AS approved, deleted::BOOLEAN AS deleted)
FROM texts
