-- uses: payload_winners
SELECT * FROM ledger ANTI JOIN payload_winners USING (id)
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2025-07-20 14:00:00+00' AS load_timestamp FROM payload_winners
