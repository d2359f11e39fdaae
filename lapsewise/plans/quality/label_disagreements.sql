-- uses: judged_cycles
SELECT msno, cycle_start, cycle_expire,
    if(is_matched, if(true_churn = 1, 'false_negative', 'false_positive'), 'unmatched') AS kind,
    true_churn, rebuilt_churn
FROM judged_cycles
WHERE NOT is_matched OR rebuilt_churn <> true_churn
