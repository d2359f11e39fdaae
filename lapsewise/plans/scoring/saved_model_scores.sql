-- uses: feature_table, live_model, model_input_values
WITH RECURSIVE nodes AS (
    SELECT unnest(nodes, recursive := true) FROM live_model
), walk AS (
    SELECT msno, cutoff_date, unnest((SELECT list(DISTINCT tree) FROM nodes)) AS tree, 0 AS node FROM feature_table
    UNION ALL
    SELECT msno, cutoff_date, tree, if(value < threshold, yes_node, no_node)
    FROM walk JOIN nodes USING (tree, node) JOIN model_input_values USING (msno, cutoff_date, input_name)
), leaves AS (
    SELECT msno, cutoff_date, sum(leaf_value ORDER BY tree) AS total,
        (SELECT model_version FROM live_model) AS model_version
    FROM walk JOIN nodes USING (tree, node)
    GROUP BY msno, cutoff_date
)
SELECT msno, cutoff_date, base_margin + total AS margin,
    1 / (1 + exp(-(calibration_slope * margin + calibration_intercept))) AS calibrated_churn_probability, model_version
FROM leaves JOIN live_model USING (model_version)
