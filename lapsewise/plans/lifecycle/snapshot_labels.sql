-- uses: transaction_fact, membership_spells
WITH horizon AS (SELECT max(transaction_date) AS last_day FROM payment_transactions)
SELECT t.msno, membership_expire_date AS cutoff_date, transaction_date, spell_id, spell_start, spell_expire,
    is_auto_renew, payment_plan_days, plan_list_price, actual_amount_paid, payment_method_id, is_cancel,
    cutoff_date < spell_expire AS renewed_in_spell,
    membership_expire_date = spell_expire AND (SELECT last_day FROM horizon) - spell_expire < 30 AS label_censored,
    if(membership_expire_date < spell_expire, 0, if((SELECT last_day FROM horizon) - spell_expire < 30, NULL, 1))
        AS churn
FROM transaction_fact t
JOIN membership_spells s ON s.msno = t.msno AND membership_expire_date BETWEEN spell_start AND spell_expire
WHERE NOT EXISTS (
    FROM transaction_fact later
    WHERE later.msno = t.msno
        AND later.membership_expire_date = t.membership_expire_date
        AND later.transaction_date > t.transaction_date
)
