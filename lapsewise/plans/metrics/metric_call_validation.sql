WITH classed AS (
    SELECT *, ['payment_plan_days', 'city', 'gender', 'registered_via'] AS allowed, CASE
        WHEN metric IN ('active_subscribers', 'new_subscriptions') THEN 'monthly'
        WHEN metric IN ('churn_rate', 'renewal_rate', 'avg_predicted_risk', 'avg_revenue_exposure') THEN 'row'
        ELSE 'unknown'
    END AS metric_kind
    FROM metric_calls
)
SELECT call_id, CASE
    WHEN tool = 'check_freshness' THEN 'ok'
    WHEN tool NOT IN ('query_metrics', 'compare_segments', 'get_prediction_summary') THEN 'unknown_tool'
    WHEN tool = 'query_metrics' AND metric_kind = 'unknown' THEN 'bad_metric'
    WHEN tool = 'compare_segments' AND metric_kind <> 'row' THEN 'bad_metric'
    WHEN list_count([segment_column, segment_value]) = 1 THEN 'half_segment'
    WHEN NOT list_contains(allowed, segment_column) THEN 'bad_segment_column'
    WHEN tool = 'compare_segments' AND list_count([b_segment_column, b_segment_value]) = 1 THEN 'half_segment'
    WHEN tool = 'compare_segments' AND NOT list_contains(allowed, b_segment_column) THEN 'bad_segment_column'
    WHEN tool = 'query_metrics' AND metric_kind = 'monthly' AND segment_column IS NOT NULL THEN 'segment_not_supported'
    ELSE 'ok'
END AS status
FROM classed
