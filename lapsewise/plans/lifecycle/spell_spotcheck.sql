-- uses: membership_spells
WITH drawn AS (
    SELECT msno FROM payment_transactions GROUP BY msno HAVING count(*) > 3
    QUALIFY rank() OVER (ORDER BY md5(msno || 'spotcheck-seed')) <= 10
)
SELECT msno, 'transaction' AS kind, transaction_date AS from_date, membership_expire_date AS to_date,
    is_cancel, is_auto_renew, payment_plan_days
FROM payment_transactions SEMI JOIN drawn USING (msno)
UNION ALL BY NAME
SELECT msno, 'spell' AS kind, spell_start AS from_date, spell_expire AS to_date,
    spell_id, n_transactions, had_cancel_event
FROM membership_spells SEMI JOIN drawn USING (msno)
