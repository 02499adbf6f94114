-- uses: recent_history
SELECT * FROM recent_history
