-- uses: scd2_history
SELECT * FROM scd2_history
