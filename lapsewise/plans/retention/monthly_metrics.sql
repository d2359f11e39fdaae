-- uses: membership_spells, snapshot_labels
WITH calendar AS (
    SELECT unnest(range(
        (SELECT date_trunc('month', min(spell_start)) FROM membership_spells), max(cutoff_date) + 1, INTERVAL 1 MONTH
    ))::DATE AS month
    FROM snapshot_labels
)
SELECT month,
    (SELECT count(DISTINCT msno) FROM membership_spells WHERE spell_start <= last_day(month) AND spell_expire >= month)
        AS n_active_subscribers,
    nullif(count(cutoff_date), 0) AS n_snapshots,
    sum((NOT label_censored)::INT)::BIGINT AS n_labeled,
    sum(churn)::BIGINT AS n_churn,
    avg(churn) AS churn_rate,
    sum(renewed_in_spell::INT)::BIGINT AS n_renewed,
    (SELECT count(*) FROM membership_spells WHERE spell_start BETWEEN month AND last_day(month)) AS n_new_spells,
    avg(1 - churn) AS renewal_rate
FROM calendar LEFT JOIN snapshot_labels ON date_trunc('month', cutoff_date) = month
GROUP BY month
