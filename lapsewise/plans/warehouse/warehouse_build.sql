-- uses: monthly_metrics, cohort_retention, cohort_heatmap, retention_curve, risk_exposure
SELECT 'customer_dimension' AS model, count(*) AS n_rows, count(DISTINCT msno) AS n_members FROM customer_dimension
UNION ALL SELECT 'transaction_fact', count(*), count(DISTINCT msno) FROM transaction_fact
UNION ALL SELECT 'activity_fact', count(*), count(DISTINCT msno) FROM user_logs
UNION ALL SELECT 'membership_spells', count(*), count(DISTINCT msno) FROM membership_spells
UNION ALL SELECT 'snapshot_labels', count(*), count(DISTINCT msno) FROM snapshot_labels
UNION ALL SELECT 'feature_table', count(*), count(DISTINCT msno) FROM member_snapshots
UNION ALL SELECT 'risk_exposure', count(*), count(DISTINCT msno) FROM risk_exposure
UNION ALL SELECT 'monthly_metrics', count(*), NULL FROM monthly_metrics
UNION ALL SELECT 'cohort_retention', count(*), NULL FROM cohort_retention
UNION ALL SELECT 'cohort_heatmap', count(*), NULL FROM cohort_heatmap
UNION ALL SELECT 'retention_curve', count(*), NULL FROM retention_curve
