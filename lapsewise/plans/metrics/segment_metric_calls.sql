-- uses: valid_calls, call_group_rows
SELECT c.call_id, metric, count(msno) AS n, avg(measure) AS metric_value
FROM valid_calls c LEFT JOIN call_group_rows r ON r.call_id = c.call_id AND NOT label_censored
WHERE tool = 'query_metrics' AND metric NOT IN ('active_subscribers', 'new_subscriptions')
GROUP BY ALL
