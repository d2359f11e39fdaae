-- uses: metric_call_validation
SELECT * FROM metric_calls WHERE call_id IN (SELECT call_id FROM metric_call_validation WHERE status = 'ok')
