-- uses: member_snapshots
SELECT *, if(cutoff_date >= DATE '2017-01-01', 'test', if(cutoff_date >= DATE '2016-12-01', 'val', 'train')) AS split
FROM member_snapshots
WHERE churn IS NOT NULL AND cutoff_date < DATE '2017-03-01'
