-- uses: annotate_requests
SELECT * FROM annotate_requests
