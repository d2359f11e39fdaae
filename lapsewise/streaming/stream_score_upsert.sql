-- uses: member_request_scoring
WITH fresh AS (SELECT DISTINCT * EXCLUDE (request_id, status) FROM member_request_scoring WHERE status = 'ok')
FROM fresh UNION ALL BY NAME FROM model_predictions ANTI JOIN fresh USING (msno, cutoff_date)
