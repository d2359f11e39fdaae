-- uses: snapshot_labels
SELECT date_trunc('month', registration_init_time)::DATE AS cohort_month,
    count(*) AS n_snapshots, sum(churn)::BIGINT AS n_churn, n_churn / count(churn) AS churn_rate
FROM members JOIN snapshot_labels USING (msno)
GROUP BY cohort_month
