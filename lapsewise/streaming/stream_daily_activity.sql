SELECT msno, log_date, count(*) AS n_rows, sum(COLUMNS('^num_'))::BIGINT, sum(total_secs)::DECIMAL(22, 1) AS total_secs
FROM user_logs
GROUP BY msno, log_date
