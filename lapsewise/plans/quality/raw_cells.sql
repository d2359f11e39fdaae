SELECT 'members' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM members) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'payment_transactions', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_transactions)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_logs', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM user_logs) UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'billing_cycles', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM billing_cycles)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
