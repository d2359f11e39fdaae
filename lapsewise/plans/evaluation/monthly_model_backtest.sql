-- uses: member_snapshots, saved_model_scores
WITH both_scores AS (
    SELECT date_trunc('month', cutoff_date)::DATE AS cutoff_month, churn, unnest(['stored', 'live']) AS scorer,
        unnest([p.calibrated_churn_probability, l.calibrated_churn_probability]) AS score
    FROM member_snapshots
    JOIN model_predictions p USING (msno, cutoff_date)
    JOIN saved_model_scores l USING (msno, cutoff_date)
    WHERE churn IS NOT NULL
), placed AS (
    SELECT *,
        avg(churn) OVER (PARTITION BY cutoff_month, scorer ORDER BY score DESC) AS precision_here,
        sum(1 - churn) OVER (PARTITION BY cutoff_month, scorer ORDER BY score)
            - sum(1 - churn) OVER (PARTITION BY cutoff_month, scorer, score) / 2 AS renewers_beaten
    FROM both_scores
)
SELECT cutoff_month, scorer, count(*) AS n, avg(churn) AS churn_rate, avg(score) AS mean_score,
    avg(precision_here) FILTER (churn = 1) AS average_precision,
    avg(renewers_beaten) FILTER (churn = 1) / nullif(sum(1 - churn), 0) AS roc_auc,
    avg((score - churn) ** 2) AS brier
FROM placed
GROUP BY cutoff_month, scorer
