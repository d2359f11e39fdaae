-- uses: snapshot_labels
WITH cycles AS (SELECT DISTINCT * FROM billing_cycles WHERE COLUMNS(*) IS NOT NULL)
SELECT c.*, s.msno IS NOT NULL AS is_matched, churn AS rebuilt_churn, (NOT EXISTS (
    FROM cycles n WHERE n.msno = c.msno AND n.cycle_start > c.cycle_start AND n.cycle_start <= c.cycle_expire + 30
))::INT AS true_churn
FROM cycles c LEFT JOIN snapshot_labels s ON s.msno = c.msno AND cutoff_date = cycle_expire
