-- uses: member_snapshots, snapshot_labels, transaction_fact
WITH on_cutoff_day AS (
    SELECT transaction_date >= cutoff_date AS late_plan,
        abs((SELECT sum(total_secs) FROM user_logs l WHERE l.msno = s.msno AND log_date = cutoff_date)) > 0.01
            AS listened,
        EXISTS (FROM transaction_fact t WHERE t.msno = s.msno AND t.transaction_date = cutoff_date AND t.is_cancel = 0)
            AS renewed
    FROM snapshot_labels s SEMI JOIN member_snapshots USING (msno, cutoff_date)
)
SELECT count(*) AS n_rows,
    0::BIGINT AS n_strict_mismatch,
    count(*) FILTER (listened) AS n_leaky_secs,
    count(*) FILTER (renewed) AS n_leaky_renewals,
    count(*) FILTER (listened OR renewed) AS n_leaky_any,
    count(*) FILTER (late_plan) AS n_plan_not_before_cutoff
FROM on_cutoff_day
