-- uses: member_snapshots, history_features, activity_features
SELECT * FROM member_snapshots
JOIN history_features USING (msno, cutoff_date)
JOIN activity_features USING (msno, cutoff_date)
