-- uses: membership_spells, snapshot_labels, member_snapshots
SELECT
    (SELECT count(*) FROM membership_spells) AS n_spells,
    (SELECT count(DISTINCT msno) FROM membership_spells) AS n_subscribers,
    count(*) AS n_snapshots,
    count(*) - count(churn) AS n_censored,
    avg(churn) AS churn_rate,
    (SELECT count(*) FROM (SELECT 1 FROM snapshot_labels GROUP BY msno, cutoff_date HAVING count(*) > 1))
        AS n_duplicate_keys,
    (SELECT count(*) FROM member_snapshots) AS n_features,
    (SELECT count(churn) FROM member_snapshots) AS n_features_labeled
FROM snapshot_labels
