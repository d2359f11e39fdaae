-- uses: membership_spells
WITH member_months AS (
    SELECT msno, date_trunc('month', registration_init_time)::DATE AS cohort_month, unnest(range(18))::INT AS later
    FROM members
), cells AS (
    SELECT cohort_month, later AS months_since_signup,
        count(DISTINCT m.msno) AS cohort_size, count(DISTINCT s.msno) AS n_active
    FROM member_months m LEFT JOIN membership_spells s ON s.msno = m.msno
        AND later >= date_diff('month', cohort_month, spell_start)
        AND later <= date_diff('month', cohort_month, spell_expire)
    WHERE cohort_month + to_months(later) <= (SELECT max(transaction_date) FROM payment_transactions)
    GROUP BY ALL
)
SELECT *, ((20000 * n_active + cohort_size) // (2 * cohort_size) * 0.0001)::DECIMAL(5, 4) AS pct_active FROM cells
