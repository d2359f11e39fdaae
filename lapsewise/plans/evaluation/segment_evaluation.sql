-- uses: scored_rows, snapshot_segments
WITH placed AS (
    SELECT *, avg(churn) OVER (PARTITION BY segment_type, segment ORDER BY score DESC) AS precision_here
    FROM scored_rows JOIN snapshot_segments USING (msno, cutoff_date)
    WHERE split = 'test'
)
SELECT segment_type, segment, count(*) AS n, avg(churn) AS churn_rate,
    if(min(churn) < max(churn), avg(precision_here) FILTER (churn = 1), NULL) AS average_precision
FROM placed
GROUP BY segment_type, segment
HAVING n >= 20
