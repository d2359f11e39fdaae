WITH nulls AS (
    SELECT 'members' AS model, count(*) - count(msno) AS msno FROM members
    UNION ALL BY NAME
    SELECT 'payment_transactions' AS model, count(*) - count(COLUMNS(['msno', 'transaction_date', 'payment_plan_days']))
    FROM payment_transactions
    UNION ALL BY NAME
    SELECT 'user_logs' AS model, count(*) - count(COLUMNS(['msno', 'log_date'])) FROM user_logs
    UNION ALL BY NAME
    SELECT 'model_predictions' AS model, count(*) - count(COLUMNS(* EXCLUDE (top_contributing_features)))
    FROM model_predictions
), failures(model, test, n_failures) AS (
    SELECT model, name || '_not_null', n FROM nulls UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL
    SELECT 'members', 'key_unique', count(*) FROM (SELECT 1 FROM members GROUP BY msno HAVING count(*) > 1)
    UNION ALL
    SELECT 'model_predictions', 'key_unique', count(*)
    FROM (SELECT 1 FROM model_predictions GROUP BY msno, cutoff_date HAVING count(*) > 1)
)
SELECT *, n_failures = 0 AS passed FROM failures
