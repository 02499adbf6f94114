-- uses: live_rows
SELECT * FROM live_rows WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-07-20'
