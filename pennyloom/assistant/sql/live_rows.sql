-- The ledger rows that the assistant sees, with spending as positive dollars.
SELECT *, (amount * -0.001)::DECIMAL(23, 3) AS dollars FROM ledger WHERE deleted IS NOT TRUE
