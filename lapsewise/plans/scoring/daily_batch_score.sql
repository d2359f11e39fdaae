-- uses: predictions_full_refresh
WITH fresh AS (
    FROM predictions_full_refresh
    WHERE cutoff_date = (SELECT cutoff_date FROM predictions_full_refresh GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
FROM fresh UNION ALL BY NAME FROM model_predictions ANTI JOIN fresh USING (msno, cutoff_date)
