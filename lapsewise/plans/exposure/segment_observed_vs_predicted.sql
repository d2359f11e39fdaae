-- uses: risk_exposure, snapshot_segments
SELECT segment_type, segment, count(*) AS n, count(churn) AS n_labeled, avg(churn) AS observed_churn_rate,
    count(calibrated_churn_probability) AS n_scored, avg(calibrated_churn_probability) AS mean_predicted
FROM risk_exposure JOIN snapshot_segments USING (msno, cutoff_date)
GROUP BY ALL
