-- uses: raw_cells
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value_text NULLS LAST)::INT
        AS value_rank,
    value_text, count(*) AS n
FROM raw_cells
GROUP BY table_name, column_name, value_text
QUALIFY value_rank <= 10
