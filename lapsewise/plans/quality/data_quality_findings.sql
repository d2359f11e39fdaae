WITH flagged AS (
    SELECT *, msno NOT IN (SELECT msno FROM user_logs) AS silent, EXISTS (
        FROM payment_transactions n
        WHERE n.msno = t.msno AND n.is_cancel = 0 AND n.transaction_date - t.transaction_date BETWEEN 1 AND 7
    ) AS bought_within_week
    FROM payment_transactions t
)
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions)) AS n_exact_duplicates,
    (SELECT count(*) FROM (SELECT 1 FROM flagged GROUP BY msno, transaction_date HAVING count(*) > 1))
        AS n_same_day_groups,
    count(*) FILTER (is_cancel = 1) AS n_cancels,
    count(*) FILTER (is_cancel = 1 AND bought_within_week) AS n_resubscribed_7d,
    count(*) FILTER (actual_amount_paid = 0) AS n_zero_paid,
    count(*) FILTER (actual_amount_paid = 0 AND is_cancel = 0) AS n_zero_not_cancel,
    count(DISTINCT msno) FILTER (silent) AS n_without_logs,
    (SELECT count(*) FROM members WHERE bd < 0) AS n_age_negative,
    (SELECT count(*) FROM members WHERE bd > 110) AS n_age_huge,
    (SELECT count(*) FROM members WHERE bd BETWEEN 10 AND 90) AS n_age_plausible
FROM flagged
