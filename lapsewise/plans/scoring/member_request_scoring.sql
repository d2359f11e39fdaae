-- uses: predictions_full_refresh
SELECT DISTINCT request_id, r.msno, if(s.msno IS NULL, 'not_found', 'ok') AS status, s.* EXCLUDE (msno)
FROM predict_requests r
LEFT JOIN predictions_full_refresh s ON s.msno = r.msno AND (r.cutoff_date IS NULL OR r.cutoff_date = s.cutoff_date)
WHERE features IS NULL
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY s.cutoff_date DESC) = 1
