-- uses: member_snapshots
SELECT msno, cutoff_date, 'plan_days' AS segment_type, payment_plan_days::VARCHAR AS segment FROM member_snapshots
UNION ALL
SELECT msno, cutoff_date, 'tenure_band',
    if(tenure_since_registration_days > 365, '365d+', if(tenure_since_registration_days > 90, '91-365d', '0-90d'))
FROM member_snapshots
WHERE tenure_since_registration_days IS NOT NULL
