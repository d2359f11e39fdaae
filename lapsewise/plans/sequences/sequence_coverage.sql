-- uses: sequence_tensor
SELECT split, count(*) AS n, avg(churn) AS churn_rate,
    count(*) FILTER (list_sum(flatten(activity)) > 0) AS n_with_activity, n_with_activity / n AS share_with_activity
FROM sequence_tensor
GROUP BY split
