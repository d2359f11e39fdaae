-- uses: member_snapshots
WITH history AS (
    SELECT s.msno, cutoff_date, if(bd BETWEEN 10 AND 90, bd, NULL) AS bd,
        t.is_cancel, t.payment_method_id, t.payment_plan_days,
        lag(t.payment_plan_days) OVER (
            PARTITION BY s.msno, cutoff_date ORDER BY t.transaction_date, t.payment_plan_days
        ) AS plan_before
    FROM member_snapshots s LEFT JOIN payment_transactions t ON t.msno = s.msno AND t.transaction_date < cutoff_date
)
SELECT msno, cutoff_date, bd,
    count(*) FILTER (is_cancel = 0) AS prior_renewal_count,
    count(*) FILTER (is_cancel = 1) AS prior_cancellation_count,
    count(DISTINCT payment_method_id) AS distinct_payment_methods_used,
    count(*) FILTER (payment_plan_days <> plan_before) AS prior_plan_changes
FROM history
GROUP BY ALL
