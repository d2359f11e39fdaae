-- uses: valid_calls, call_group_rows
WITH sides AS (
    SELECT call_id, side, count(*) AS n, avg(measure) AS mean, var_pop(measure) AS variance,
        count(DISTINCT measure) > 1 AS varies
    FROM call_group_rows
    WHERE measure IS NOT NULL
    GROUP BY call_id, side
)
SELECT c.call_id, if(a.n + b.n IS NULL, 'empty_group', 'ok') AS status,
    coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b,
    if(status = 'ok', a.mean, NULL) AS value_a, if(status = 'ok', b.mean, NULL) AS value_b,
    a.mean - b.mean AS difference,
    if(a.varies OR b.varies,
        difference / sqrt(((a.n - 1) * a.variance + (b.n - 1) * b.variance) / greatest(a.n + b.n - 2, 1)), NULL
    ) AS cohens_d
FROM valid_calls c
LEFT JOIN sides a ON a.call_id = c.call_id AND a.side = 'a'
LEFT JOIN sides b ON b.call_id = c.call_id AND b.side = 'b'
WHERE tool = 'compare_segments'
