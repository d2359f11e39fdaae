-- uses: split_rows
WITH days AS (
    SELECT msno, cutoff_date, split, churn, cutoff_date - unnest(range(1, 91))::INT AS log_date FROM split_rows
), cells AS (
    SELECT days.*, [
        sum(num_25), sum(num_50), sum(num_75), sum(num_985), sum(num_100), sum(num_unq), sum(total_secs)::DOUBLE
    ] AS totals
    FROM days LEFT JOIN user_logs USING (msno, log_date)
    GROUP BY ALL
)
SELECT msno, cutoff_date, split, churn, list([coalesce(v, 0)::FLOAT FOR v IN totals] ORDER BY log_date) AS activity
FROM cells
GROUP BY msno, cutoff_date, split, churn
