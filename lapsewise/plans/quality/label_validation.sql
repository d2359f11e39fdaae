-- uses: judged_cycles
SELECT count(*) AS n_cycles,
    count(*) FILTER (is_matched) AS n_matched,
    count(*) FILTER (NOT is_matched) AS n_unmatched,
    count(*) FILTER (is_matched AND rebuilt_churn IS NULL) AS n_censored,
    count(rebuilt_churn) AS n_comparable,
    count(*) FILTER (rebuilt_churn = true_churn) AS n_agree,
    count(*) FILTER (rebuilt_churn < true_churn) AS n_false_negative,
    count(*) FILTER (rebuilt_churn > true_churn) AS n_false_positive,
    coalesce(avg((rebuilt_churn = true_churn)::INT), 0) AS agreement_rate
FROM judged_cycles
