-- uses: scd2_history
SELECT seq, location_id, valid_from FROM scd2_history
