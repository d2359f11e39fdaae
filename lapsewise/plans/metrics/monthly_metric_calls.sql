-- uses: valid_calls, monthly_metrics
SELECT call_id, metric, month, if(metric = 'active_subscribers', n_active_subscribers, n_new_spells) AS metric_value,
    coalesce(sum(metric_value) OVER (PARTITION BY call_id), 0)::BIGINT AS total
FROM valid_calls LEFT JOIN monthly_metrics ON month BETWEEN period_start AND period_end
WHERE tool = 'query_metrics' AND metric IN ('active_subscribers', 'new_subscriptions')
