-- uses: feature_table, live_model
WITH cells AS (
    FROM (SELECT msno, cutoff_date, COLUMNS(* EXCLUDE (msno, cutoff_date))::VARCHAR FROM feature_table)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (msno, cutoff_date))))
)
SELECT msno, cutoff_date, input_name, CASE
    WHEN category IS NULL THEN coalesce(try_cast(cell AS DOUBLE), try_cast(cell AS BOOLEAN)::DOUBLE, fill_value)
    WHEN coalesce(cell, 'missing') = category THEN 1
    ELSE 0
END AS value
FROM cells JOIN (SELECT unnest(inputs, recursive := true) FROM live_model) USING (feature)
