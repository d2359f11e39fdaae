-- uses: activity_freshness, member_snapshots
SELECT max(last_activity_date) AS max_activity_date,
    count(*) AS n_customers,
    count(*) - count(last_activity_date) AS n_customers_no_activity,
    ((20000 * count(last_activity_date) + count(*)) // nullif(2 * count(*), 0) * 0.0001)::DECIMAL(5, 4)
        AS pct_with_any_activity,
    (SELECT min(cutoff_date) FROM member_snapshots) AS min_snapshot_date,
    (SELECT max(cutoff_date) FROM member_snapshots) AS max_snapshot_date
FROM activity_freshness
