-- uses: saved_model_scores
WITH march AS (
    SELECT DATE '2017-03-01' + unnest(range(31))::INT AS cutoff_date
), upserted AS (
    SELECT cutoff_date, f.calibrated_churn_probability AS fresh, p.calibrated_churn_probability AS earlier
    FROM saved_model_scores f FULL JOIN model_predictions p USING (msno, cutoff_date)
)
SELECT cutoff_date,
    count(fresh) FILTER (earlier IS NULL) AS n_inserted,
    count(fresh) FILTER (earlier IS NOT NULL) AS n_updated,
    count(earlier) FILTER (fresh IS NULL) AS n_kept,
    avg(coalesce(fresh, earlier)) AS mean_probability
FROM march LEFT JOIN upserted USING (cutoff_date)
GROUP BY cutoff_date
