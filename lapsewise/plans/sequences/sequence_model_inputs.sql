-- uses: sequence_tensor, sequence_channel_stats, encoded_features
WITH tensors AS (
    SELECT *, (SELECT list({'mean': mean, 'sd': sd} ORDER BY channel_index) FROM sequence_channel_stats) AS scales
    FROM sequence_tensor
)
SELECT msno, cutoff_date, t.split, churn,
    [
        [((ln(1 + greatest(day[c]::DOUBLE, 0)) - scales[c].mean) / scales[c].sd)::FLOAT FOR c IN range(1, 8)]
        FOR day IN activity
    ] AS normalised,
    scaled, flags, categories
FROM tensors t JOIN encoded_features USING (msno, cutoff_date)
WHERE scales IS NOT NULL
