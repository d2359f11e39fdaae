-- uses: feature_table, split_rows, numeric_features
WITH cells AS (
    FROM (SELECT msno, cutoff_date, COLUMNS(* EXCLUDE (msno, cutoff_date))::VARCHAR FROM feature_table)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (msno, cutoff_date))))
)
SELECT msno, cutoff_date, split, feature, place, try_cast(cell AS DOUBLE) AS value
FROM cells JOIN numeric_features USING (feature) LEFT JOIN split_rows USING (msno, cutoff_date)
