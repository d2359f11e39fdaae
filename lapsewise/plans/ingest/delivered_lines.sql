WITH files AS (
    SELECT file_id, string_split(replace(csv_text, E'\r\n', E'\n'), E'\n') AS pieces FROM transaction_files
), lines AS (
    SELECT file_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no, len(pieces) AS n_pieces
    FROM files
), cut AS (
    SELECT file_id, line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM lines
    WHERE line_no > 1 AND (line <> '' OR line_no < n_pieces)
), unquoted AS (
    SELECT *, [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f FROM cut
)
SELECT file_id, line_no::INT AS line_no, f, coalesce(
    len(raw) = 9 AND array_to_string(raw, ',') = line
    AND f[1] IS NOT NULL AND f[3] IS NOT NULL AND f[7] IS NOT NULL
    AND list_bool_and([x IS NULL OR regexp_full_match(x, '-?[0-9]{1,9}') FOR x IN [f[2], f[3], f[6], f[9]]])
    AND list_bool_and([x IS NULL OR regexp_full_match(x, '-?[0-9]{1,9}(\.[0-9]{1,2})?') FOR x IN [f[4], f[5]]])
    AND list_bool_and([
        x IS NULL OR (length(x) = 10 AND x IS NOT DISTINCT FROM try_cast(x AS DATE)::VARCHAR) FOR x IN [f[7], f[8]]
    ]), false) AS is_good
FROM unquoted
