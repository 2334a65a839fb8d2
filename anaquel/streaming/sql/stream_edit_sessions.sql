-- uses: edit_sessions
SELECT * FROM edit_sessions
