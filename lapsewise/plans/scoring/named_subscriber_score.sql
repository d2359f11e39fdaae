-- uses: predictions_full_refresh
WITH busiest AS (
    SELECT msno, min(cutoff_date) AS earliest, max(cutoff_date) AS latest
    FROM predictions_full_refresh
    GROUP BY msno
    ORDER BY count(*) DESC, msno
    LIMIT 1
), lookups AS (
    SELECT unnest(['latest', 'earliest', 'day_before']) AS lookup, msno, unnest([latest, earliest, earliest - 1]) AS asked
    FROM busiest
)
SELECT lookup, l.msno, if(s.msno IS NULL, 'not_found', 'ok') AS status, s.* EXCLUDE (msno)
FROM lookups l LEFT JOIN predictions_full_refresh s ON s.msno = l.msno AND s.cutoff_date = asked
