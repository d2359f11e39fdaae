-- uses: numeric_features, numeric_cells
WITH train AS (
    SELECT feature, value, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill
    FROM numeric_cells
    WHERE split = 'train'
)
SELECT feature, count(fill) - count(value) AS n_null, coalesce(max(fill), 0) AS median,
    coalesce(avg(coalesce(value, fill)), 0) AS mean, coalesce(stddev_pop(coalesce(value, fill)), 0) AS sd
FROM numeric_features LEFT JOIN train USING (feature)
GROUP BY feature
