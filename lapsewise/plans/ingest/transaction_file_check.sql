-- uses: delivered_lines
SELECT file_id, file_name,
    count(line_no) AS n_lines,
    count(*) FILTER (NOT is_good) AS n_bad,
    min(line_no) FILTER (NOT is_good) AS first_bad_line,
    n_bad = 0 AS accepted
FROM transaction_files LEFT JOIN delivered_lines USING (file_id)
GROUP BY file_id, file_name
