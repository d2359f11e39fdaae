-- uses: transaction_fact
WITH openings AS (
    SELECT t.msno, t.transaction_date AS spell_start,
        row_number() OVER (PARTITION BY t.msno ORDER BY t.transaction_date) AS spell_id
    FROM transaction_fact t
    ASOF LEFT JOIN transaction_fact p ON p.msno = t.msno AND t.transaction_date > p.transaction_date
    WHERE (t.transaction_date - p.membership_expire_date <= 30) IS NOT TRUE
)
SELECT t.msno, spell_id, spell_start,
    arg_max_null(membership_expire_date, transaction_date) AS spell_expire,
    count(*) AS n_transactions,
    max(is_cancel = 1) AS had_cancel_event,
    arg_max_null(is_auto_renew, transaction_date) AS is_auto_renew_at_end,
    arg_max_null(payment_plan_days, transaction_date) AS payment_plan_days_at_end
FROM transaction_fact t ASOF JOIN openings o ON o.msno = t.msno AND t.transaction_date >= o.spell_start
GROUP BY ALL
