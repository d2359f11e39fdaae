SELECT msno,
    (SELECT max(log_date) FROM user_logs l WHERE l.msno = m.msno) AS last_activity_date,
    (SELECT count(*) FROM user_logs l WHERE l.msno = m.msno) AS n_activity_rows,
    msno NOT IN (SELECT msno FROM user_logs) AS has_no_activity_ever
FROM members m
