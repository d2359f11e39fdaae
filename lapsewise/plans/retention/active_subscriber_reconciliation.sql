-- uses: monthly_metrics, membership_spells
SELECT month, n_active_subscribers AS n_mart, count(DISTINCT msno) AS n_direct, n_mart = n_direct AS reconciled,
    count(DISTINCT msno) FILTER (spell_expire >= last_day(month)) AS n_month_end
FROM monthly_metrics LEFT JOIN membership_spells ON spell_start <= last_day(month) AND spell_expire >= month
GROUP BY month, n_mart
