-- uses: raw_cells
WITH described AS (
    SELECT 'members' AS table_name, column_name, column_type FROM (DESCRIBE members)
    UNION ALL SELECT 'payment_transactions', column_name, column_type FROM (DESCRIBE payment_transactions)
    UNION ALL SELECT 'user_logs', column_name, column_type FROM (DESCRIBE user_logs)
    UNION ALL SELECT 'billing_cycles', column_name, column_type FROM (DESCRIBE billing_cycles)
), cells AS (
    SELECT *, 1 AS cell, coalesce(try_cast(value_text AS DOUBLE), epoch(try_cast(value_text AS DATE))) AS magnitude
    FROM raw_cells
)
SELECT table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    count(cell) AS n_rows,
    count(cell) - count(value_text) AS n_null,
    coalesce(avg((value_text IS NULL)::INT * cell), 0) AS null_rate,
    count(DISTINCT value_text) AS n_distinct,
    arg_min(value_text, magnitude) FILTER (column_type <> 'VARCHAR') AS min_value,
    arg_max(value_text, magnitude) FILTER (column_type <> 'VARCHAR') AS max_value
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
